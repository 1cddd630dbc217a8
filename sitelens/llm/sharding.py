"""Shards of near equal size through a fixed number of virtual slots.

A record's slot is a hash of its id and never changes.  A small versioned table
maps slots to shards; only this map is edited when shards are added or have
grown apart, so a rebalance moves whole slots and leaves all others in place.

* :func:`slot_sizes` adds up bytes and rows per slot (combined before the shuffle);
* :func:`balance` edits a map, or makes the first one, so that shards are near equal;
* :func:`save_map` and :func:`load_map` keep every version of the map.

There are ``SLOTS`` slots whatever the input, so the map fits in one small table.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.llm.tables import read_text_table, unused_name
from sitelens.session import fresh_dir, staged
from sitelens.sources.store import read_current, write_next_version

SLOTS = 8192
MAP_SCHEMA = "slot int, shard int, bytes long, rows long"
#: Shards may differ from their mean by this share before a rebalance moves slots.
TOLERANCE = 0.001
RECORD_BYTES = 8


def slot_of(id_col: str, slots: int = SLOTS):
    """Virtual slot of a record, decided by its id alone; null ids share one."""
    return F.pmod(F.xxhash64(id_col), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and rows of every slot that has rows, from records with ``vslot`` and ``size``."""
    sums = records.groupBy("vslot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    return {r.vslot: (r.bytes, r.rows) for r in sums.collect()}


def balance(sizes: Mapping[int, tuple[int, int]], shards: int, slots: int = SLOTS,
            current: Mapping[int, int] | None = None) -> dict[int, int]:
    """The slot-to-shard map with near equal bytes per shard.

    Slots of ``current`` stay where they are while their shard has room.  What
    is above the mean moves, largest slots first, each to the emptiest shard.
    """
    weight = lambda slot: sizes.get(slot, (0, 0))[0]
    target = sum(map(weight, range(slots))) / shards * (1 + TOLERANCE)
    filled, placed, loose = [0] * shards, {}, []
    for slot in sorted(range(slots), key=lambda s: (-weight(s), s)):
        shard = (current or {}).get(slot)
        if shard is not None and shard < shards and filled[shard] + weight(slot) <= target:
            placed[slot] = shard
            filled[shard] += weight(slot)
        else:
            loose.append(slot)
    emptiest = [(size, shard) for shard, size in enumerate(filled)]
    heapq.heapify(emptiest)
    for slot in loose:
        size, shard = emptiest[0]
        placed[slot] = shard
        heapq.heapreplace(emptiest, (size + weight(slot), shard))
    return placed


def save_map(spark: SparkSession, placed: Mapping[int, int], sizes: Mapping[int, tuple[int, int]], folder: str) -> str:
    """Write the map as the next version in ``folder`` and return that version's path."""
    rows = [(slot, shard, *sizes.get(slot, (0, 0))) for slot, shard in sorted(placed.items())]
    return write_next_version(spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1), folder)


def load_map(spark: SparkSession, folder: str) -> dict[int, int]:
    """The newest version of the map in ``folder``; empty when there is none."""
    schema = spark.createDataFrame([], MAP_SCHEMA).schema
    table = read_current(spark, folder, schema)
    return {r.slot: r.shard for r in table.collect()} if table else {}


def shard_records(records: DataFrame, shards: int, folder: str, id_col: str = "doc_id") -> DataFrame:
    """``records`` with their ``shard`` and gapless ``position`` in it, by id within a slot.

    ``records`` needs an id column and a ``size`` in bytes.  The map in
    ``folder`` is edited to fit, and its new version stored.  Repeated rows take
    a position each.  Columns named shard or position are replaced, all others are kept.
    """
    spark = records.sparkSession
    vslot, offset, nth = (unused_name(records, name) for name in ("vslot", "offset", "nth"))
    slotted = staged(records.withColumn(vslot, slot_of(id_col)), "sharding")
    sizes = slot_sizes(slotted.select(F.col(vslot).alias("vslot"), "size"))
    placed = balance(sizes, shards, current=load_map(spark, folder))
    version = save_map(spark, placed, sizes, folder)
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = spark.read.schema(MAP_SCHEMA).parquet(version).select(
        F.col("slot").alias(vslot), "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias(offset))
    others = [c for c in records.columns if c not in ("shard", "position")]
    in_slot = F.row_number().over(Window.partitionBy(vslot).orderBy(id_col))
    return (slotted.select(*others, vslot, in_slot.alias(nth)).join(F.broadcast(slots), vslot)
            .select(*others, "shard", (F.col(offset) + F.col(nth) - 1).alias("position")))


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Every document's shard, with near equal bytes in all shards.

    A document's size is its text's UTF-8 bytes and ``RECORD_BYTES`` for its id.
    ``slot`` is its position in the shard.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_text_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_records(docs, shards, fresh_dir(spark, "shard_map")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
