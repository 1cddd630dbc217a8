"""Ranking rows within groups when one group may hold a large share of the data.

``row_number()`` over ``Window.partitionBy(group)`` sorts each group inside one
task, so a hot group (a chain name near a large city) becomes one straggler.
For a top-k, Spark plans the window with a partial group limit before the
shuffle, which is safe; :func:`top_k_per_group` uses that.

For a full ranking, :func:`rank_within_groups` range-partitions the rows on
the group and order keys, so a hot group is spread over several partitions,
numbers rows inside each partition, and adds per-partition offsets computed
from a small table of counts.  The range-partitioned data is checkpointed to
the shared checkpoint folder first so every branch sees the same partitions.
:func:`greatest_before` splits a running maximum in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.session import checkpoint_root


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "hit_rank") -> DataFrame:
    """Rows with row_number() <= k per group (planned as a partial top-k before the shuffle)."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= int(k)))


def rank_within_groups(df: DataFrame, group_cols: list[str], order: list[Column],
                       rank_col: str = "hit_rank", partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number per group in ``order``; ``order`` must be a total order."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols] + list(order)
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    stats = ranged.groupBy("_pid", *group_cols).agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    stats = stats.select("_pid", *group_cols, "_first", "_offset")
    joined = ranged.join(stats, ["_pid", *group_cols], "inner")
    rank = (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("int")
    return joined.withColumn(rank_col, rank).drop("_pid", "_seq", "_first", "_offset")


def greatest_before(df: DataFrame, group_cols: list[str], order: str, value: str, out: str,
                    partitions: int | None = None) -> DataFrame:
    """Add the greatest ``value`` of the rows before each row of its group; null if there is none.

    ``order`` must be unique within a group.  Null group columns form groups like any other.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, order]
    ranged = df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    earlier_rows = Window.partitionBy("_pid", *group_cols).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier_parts = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ranged.groupBy("_pid", *group_cols).agg(F.max(value).alias("_max"))
             .withColumn("_before", F.max("_max").over(earlier_parts))
             .where(F.col("_before").isNotNull())
             .select(F.col("_pid").alias("_part"), "_before", *[F.col(c).alias(f"_of_{c}") for c in group_cols]))
    same = F.col("_pid") == F.col("_part")
    for c in group_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return (ranged.withColumn("_here", F.max(value).over(earlier_rows)).join(parts, same, "left")
            .select(*df.columns, F.greatest("_here", "_before").alias(out)))
