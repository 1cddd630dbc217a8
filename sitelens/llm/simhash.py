"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's 64-bit fingerprint has a bit set where over half of its word
shingles' hashes have it set.  Two documents are linked when their
fingerprints differ in at most ``max_distance`` bits, and a group is a
connected component of these links.

**Covering masks.**  Number the bits by the nonzero vectors of r + 1 binary
digits, r being the distance.  Table v compares the bits whose vector has an
odd inner product with v.  At most r differing bits span at most r dimensions,
so some v is orthogonal to all of them: every pair within the distance agrees
in at least one of the 2^(r+1) - 1 tables, with certainty.

**No pairs.**  Fingerprints that share a bucket are not compared with each
other.  Two fingerprints are within distance r exactly when both are within r/2
of a common midpoint, so each one names the midpoints around it, reached by
flipping bits that its shared buckets leave out, and those that name the same
midpoint are linked in a star.  A midpoint has only so many fingerprints around
it (65 for distance 2), so no group grows with the data, whatever share of all
documents one family of copies holds.

Equal fingerprints are reduced to one before anything is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.tables import read_text_table, unused_name
from sitelens.operators.components import connected_components
from sitelens.session import staged

BITS = 64
SEED = 42
#: Shingles hashed at a time, so that a very long text needs no more memory than others.
BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The fingerprint of one UTF-8 text as a signed 64-bit integer; 0 when it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    total = len(words) - size + 1
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, BLOCK):
        part = words[start:start + BLOCK + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle: int = 3) -> Column:
    """Fingerprint column of a text column; A-Z count as a-z, and null as an empty text."""
    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(x, shingle) for x in batch], dtype="int64")

    return hashed(text.cast("binary"))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def covering_masks(max_distance: int) -> list[int]:
    """The bits that each table compares, as signed 64-bit integers."""
    vectors = (1 << (max_distance + 1)) - 1
    return [_signed(sum(1 << bit for bit in range(BITS) if ((bit % vectors + 1) & v).bit_count() % 2))
            for v in range(1, vectors + 1)]


def fingerprint_links(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """(a, b): links that join all of the distinct fingerprints ``fp`` within the distance.

    Every link is between fingerprints within ``max_distance`` bits, and any two
    of these are joined directly or over one fingerprint near both.
    ``max_distance`` must be even and positive.
    """
    if max_distance < 2 or max_distance % 2:
        raise ValueError("max_distance must be even and positive")
    masks = covering_masks(max_distance)
    buckets = distinct.select("fp", F.explode(F.array(*[
        F.struct(F.lit(t).alias("table"), F.col("fp").bitwiseAND(F.lit(mask)).alias("key"))
        for t, mask in enumerate(masks)])).alias("bucket"))
    shared = staged(buckets.groupBy("bucket").count().where("count > 1").select("bucket"), "simhash")
    left_out = F.element_at(F.array(*[F.lit(~mask) for mask in masks]), F.col("bucket.table") + 1)
    met = buckets.join(shared, "bucket").groupBy("fp").agg(F.bit_or(left_out).alias("free"))
    flips = [_signed(sum(1 << bit for bit in bits))
             for n in range(max_distance // 2 + 1) for bits in combinations(range(BITS), n)]
    around = F.filter(F.array(*[F.lit(flip) for flip in flips]),
                      lambda flip: flip.bitwiseAND(F.col("free")) == flip)
    midpoints = (met.select("fp", F.explode(around).alias("flip"))
                 .groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("midpoint"))
                 .agg(F.collect_set("fp").alias("near")).where(F.size("near") > 1))
    return (midpoints.select(F.array_min("near").alias("a"), F.explode("near").alias("b"))
            .where("a != b"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """(id, fp, component_id) of every row: its fingerprint and its group's smallest id.

    Null and empty texts, and texts of white space only, have fingerprint 0 and
    are linked like any other.  Repeated rows give repeated results.
    """
    prints = staged(docs.select(id_col, simhash(F.col(text_col), shingle).alias("fp")), "simhash")
    distinct = staged(prints.groupBy("fp").agg(F.min(id_col).alias("first")), "simhash")
    links = fingerprint_links(distinct, max_distance)
    members = connected_components(links).join(distinct, F.col("node") == F.col("fp")).select(
        "fp", "component", "first")
    smallest = members.groupBy("component").agg(F.min("first").alias("smallest"))
    linked = members.join(smallest, "component").select("fp", "smallest")
    groups = staged(distinct.join(linked, "fp", "left")
                    .select("fp", F.coalesce("smallest", "first").alias("component_id")), "simhash")
    return prints.join(groups, "fp").select(id_col, "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one row of each group left, the one with the smallest id.

    Of rows that repeat this id one is left; a row without an id is left only where its group has no id.
    """
    # Written with a number of its own, each row can be told from others with its id.
    row = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"),
                   F.monotonically_increasing_id().alias("number"))
    own, other = unused_name(docs, "_row"), unused_name(docs, "_number")
    numbered = staged(docs.withColumn(own, row), "simhash")
    groups = near_duplicate_groups(numbered, own, text_col, shingle, max_distance)
    copies = groups.where(f"{own}.number != component_id.number").select(F.col(f"{own}.number").alias(other))
    return numbered.join(copies, F.col(f"{own}.number") == F.col(other), "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    ``fingerprint`` has 16 lowercase hexadecimal digits; ``component_id`` is the
    smallest ``doc_id`` that can be reached over links, the document included.
    """
    groups = near_duplicate_groups(read_text_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
