"""Mixing sources to target weights by Sainte-Lague apportionment of equal blocks.

A block is one word, so that the smallest source and shard get their share however
large the others are.  Each source gets blocks in proportion to its target: one after
the other, a block goes to the source with the highest quotient
target / (2 * blocks so far + 1).  The same rule divides a source's blocks over its
shards.  Within a shard, documents are laid out in an order drawn from a seed, and
the mix takes the shard's first words of that layout; once it has taken all of them
it starts anew, up to ``MAX_REPEATS`` times.

Shards are hashes of document ids and texts, so a source that holds most of the rows is
still spread over ``SHARDS`` tasks, and only sums per source and shard leave
them.  Sources are what weights are given for, so their number is small.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.llm.tables import WHITE_SPACE, read_text_table
from sitelens.session import staged

#: How much of each source is wanted, in turn for the sources in order of their names.
WEIGHTS = (3, 1, 2)
#: Words in the mix for each word there is.
MIX_SHARE = 1.5
MAX_REPEATS = 2
SHARDS = 256
SEED = 7


def targets(sizes: Sequence[int], weights: Sequence[float], wanted: float) -> list[float]:
    """Shares of ``wanted`` by weight, none above MAX_REPEATS times its size; what is above goes to the others."""
    share, full = [0.0] * len(sizes), set()
    while True:
        left = wanted - sum(MAX_REPEATS * sizes[i] for i in full)
        weight = sum(w for i, w in enumerate(weights) if i not in full)
        share = [MAX_REPEATS * float(size) if i in full else left * w / weight
                 for i, (size, w) in enumerate(zip(sizes, weights))]
        above = {i for i, size in enumerate(sizes) if i not in full and share[i] > MAX_REPEATS * size}
        if not above:
            return share
        full |= above


def apportion(claims: Sequence[float], blocks: int) -> list[int]:
    """``blocks`` divided over the claims by the highest quotients claim / (2 * given + 1).

    Rounding all claims by one divisor gives what these steps give for some
    number of blocks near the wanted one; the last steps are then taken, or
    taken back, one by one.  Equal quotients go to the earlier claim.
    """
    total = sum(claims)
    if not total or not blocks:
        return [0] * len(claims)
    given = np.ceil(np.asarray(claims, float) * blocks / total - 0.5).astype(int).tolist()
    step = 1 if sum(given) < blocks else -1

    def entry(i: int) -> tuple[float, int]:
        return (-claims[i] / (2 * given[i] + 1), i) if step > 0 else (
            claims[i] / (2 * given[i] - 1) if given[i] else float("inf"), -i)

    queue = [entry(i) for i in range(len(claims))]
    heapq.heapify(queue)
    for _ in range(abs(blocks - sum(given))):
        i = abs(queue[0][1])
        given[i] += step
        heapq.heapreplace(queue, entry(i))
    return given


def _taken(docs: DataFrame, row: Column, weights: Sequence[float] | Mapping[str | None, float], id_col: str,
           text_col: str, source_col: str, share: float, seed: int) -> DataFrame:
    """(row, source, size, source_size, target, taken): ``row`` of every row of ``docs``, and what the mix takes of it."""
    spark = docs.sparkSession
    words = F.size(F.array_remove(F.split(text_col, f"{WHITE_SPACE}+"), ""))
    sized = staged(docs.select(
        row.alias("row"), F.col(source_col).alias("source"),
        F.greatest(F.coalesce(words, F.lit(0)), F.lit(0)).cast("long").alias("size"),
        F.pmod(F.xxhash64(id_col, text_col, F.lit(seed)), F.lit(SHARDS)).cast("int").alias("shard"),
        F.xxhash64(id_col, text_col, F.lit(seed + 1)).alias("place")), "mixing")
    cells = sized.groupBy("source", "shard").agg(F.sum("size").alias("size")).collect()
    shards: dict[str | None, dict[int, int]] = {}
    for cell in cells:
        shards.setdefault(cell.source, {})[cell.shard] = cell["size"]
    sources = sorted(shards, key=lambda s: (s is None, s or ""))
    sizes = [sum(shards[s].values()) for s in sources]
    weight = [weights[s] if isinstance(weights, Mapping) else weights[i % len(weights)] for i, s in enumerate(sources)]
    aims = targets(sizes, weight, share * sum(sizes)) if sources else []
    rows = []
    for source, size, aim, blocks in zip(sources, sizes, aims, apportion(aims, round(sum(aims)))):
        own = sorted(shards[source].items())
        for (shard, all_words), quota in zip(own, apportion([n for _, n in own], blocks)):
            rows.append((source, shard, size, aim, all_words, quota))
    quotas = spark.createDataFrame(
        rows, "q_source string, q_shard int, source_size long, target double, all long, quota long")
    layout = Window.partitionBy("source", "shard").orderBy("place", "size")
    until = F.sum("size").over(layout.rowsBetween(Window.unboundedPreceding, 0))
    laid = sized.withColumn("start", until - F.col("size"))
    rounds = F.least(F.lit(MAX_REPEATS), F.floor(F.col("quota") / F.greatest("all", F.lit(1))))
    rest = F.when(rounds < MAX_REPEATS, F.col("quota") - rounds * F.col("all")).otherwise(0)
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - F.col("start")))
    own_quota = F.col("source").eqNullSafe(F.col("q_source")) & (F.col("shard") == F.col("q_shard"))
    return laid.join(quotas, own_quota).select(
        "row", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mix(docs: DataFrame, weights: Sequence[float] | Mapping[str | None, float] = WEIGHTS, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source", share: float = MIX_SHARE, seed: int = SEED) -> DataFrame:
    """(id, source, size, source_size, target, taken) of every row; sizes are in words.

    ``taken`` words of a document are in the mix: its whole text as often as it
    goes into ``taken``, then that text's first words.  ``weights`` are per source,
    or given in turn to the sources by the code points of their names, null last.
    Null texts have no words.  Repeated rows are taken one by one.
    """
    return _taken(docs, F.col(id_col), weights, id_col, text_col, source_col, share, seed).select(
        F.col("row").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, weights: Sequence[float] | Mapping[str | None, float] = WEIGHTS,
                    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    share: float = MIX_SHARE) -> DataFrame:
    """The mix itself: rows of ``docs`` as often as they are taken, the last time perhaps cut short.

    Ids may be null or repeated, as every row is taken for itself.
    """
    taken = _taken(docs, F.struct(*docs.columns), weights, id_col, text_col, source_col, share, SEED)
    copies = taken.where("taken > 0").withColumn(
        "from", F.explode(F.sequence(F.lit(0), F.col("taken") - 1, F.col("size"))))
    whole, left = F.col("row")[text_col], F.col("taken") - F.col("from")
    # Cut before each word that follows white space, so that the words keep their own spacing.
    first = F.array_join(F.slice(F.split(F.regexp_replace(whole, f"^{WHITE_SPACE}+", ""),
                                         rf"(?<={WHITE_SPACE})(?!{WHITE_SPACE})"),
                                 F.lit(1), left.cast("int")), "")
    text = F.when(left >= F.col("size"), whole).otherwise(first)
    return copies.select(*[(text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    return mix(read_text_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")
