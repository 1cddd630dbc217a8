"""Per-batch output folders: idempotent writes and readers of the whole log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from sitelens.sources.store import path_exists

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, log_dir: str, batch_id: int) -> None:
    """Overwrite the folder of one micro-batch, so a replayed batch replaces itself."""
    df.write.mode("overwrite").parquet(f"{log_dir}/{BATCH_COLUMN}={int(batch_id)}")


def read_log(spark: SparkSession, log_dir: str, schema: StructType) -> DataFrame:
    """All batches of a log with their ``batch_id``; empty with that schema when none exist."""
    full = StructType(list(schema.fields) + [StructField(BATCH_COLUMN, IntegerType())])
    if not path_exists(spark, log_dir):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(log_dir)


def read_log_rows(spark: SparkSession, log_dir: str, schema: StructType) -> DataFrame:
    """All rows of a log without the batch column."""
    return read_log(spark, log_dir, schema).drop(BATCH_COLUMN)


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest batch per key (partial aggregation, no per-key sort)."""
    payload = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*payload), F.col(BATCH_COLUMN)).alias("_r"))
    return newest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in payload])
