"""Writing job outputs: versioned parquet tables and JSON-lines location files.

Without a table format such as Delta, an upsert cannot overwrite the folder it
reads from.  A versioned table is a folder of ``v=<n>`` snapshots; a merge
reads the newest complete snapshot and writes the next one, and readers always
take the newest snapshot with a ``_SUCCESS`` marker.  Writing a snapshot also
cuts the lineage of the plan that produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, StringType, StructField,
                               StructType, TimestampType)

# Output record of one location, with the field names of the published file format.
LOCATION_RECORD_TYPE = StructType([
    StructField("companyKeyword", StringType()),
    StructField("geometry", StructType([
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
    ])),
    StructField("resultName", StringType()),
    StructField("types", ArrayType(StringType())),
    StructField("vicinity", StringType()),
])

LOCATION_LIST_TYPE = ArrayType(LOCATION_RECORD_TYPE)

COMPANY_LOCATIONS_SCHEMA = StructType([
    StructField("companyName", StringType()),
    StructField("queryResultList", LOCATION_LIST_TYPE),
])


# The current details table: one row per place, the newest fetch.
DETAIL_TABLE_SCHEMA = StructType([
    StructField("place_id", StringType()),
    StructField("status", StringType()),
    StructField("name", StringType()),
    StructField("types", ArrayType(StringType())),
    StructField("lat", DoubleType()),
    StructField("lng", DoubleType()),
    StructField("vicinity", StringType()),
    StructField("permanently_closed", BooleanType()),
    StructField("fetched_at", TimestampType()),
])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def list_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Complete snapshot numbers of a versioned table, ascending."""
    fs, hpath, jvm = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    versions = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                versions.append(int(name[2:]))
    return sorted(versions)


def read_current(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame | None:
    """The newest complete snapshot, or None when the table has none yet."""
    versions = list_versions(spark, table_dir)
    if not versions:
        return None
    return spark.read.schema(schema).parquet(f"{table_dir}/v={versions[-1]}")


def write_next_version(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the next snapshot and return its path."""
    spark = df.sparkSession
    versions = list_versions(spark, table_dir)
    path = f"{table_dir}/v={(versions[-1] + 1) if versions else 1}"
    df.write.mode("overwrite").parquet(path)
    return path


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as parquet and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sink_locations_jsonl(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one JSON object per company; NULL fields are written as null."""
    (df.select("companyName", "queryResultList").write.mode("overwrite")
     .option("ignoreNullFields", "false").json(path))


def read_locations_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by :func:`sink_locations_jsonl` back with its declared schema."""
    return spark.read.schema(COMPANY_LOCATIONS_SCHEMA).json(path)
