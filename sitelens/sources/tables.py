"""Declared schemas of the raw input tables and readers for them.

Readers take a folder and bind columns by name with a declared schema, so a
reordered or widened file still reads the same, and nested responses keep
their shape even when a file holds only NULLs in a field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

from sitelens.session import table_path

COMPANY_LISTING_SCHEMA = StructType([
    StructField("company_id", LongType()),
    StructField("company_name", StringType()),
    StructField("country", StringType()),
    StructField("sector", StringType()),
    StructField("industry", StringType()),
    StructField("sub_industry", StringType()),
    StructField("ticker", StringType()),
])

CITY_LINES_SCHEMA = StructType([
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

PLACES_SCHEMA = StructType([
    StructField("place_id", StringType()),
    StructField("name", StringType()),
    StructField("lat", DoubleType()),
    StructField("lon", DoubleType()),
    StructField("prominence", DoubleType()),
    StructField("open_now", BooleanType()),
])

SEARCH_HIT_TYPE = StructType([
    StructField("place_id", StringType()),
    StructField("name", StringType()),
])

SEARCH_RESPONSES_SCHEMA = StructType([
    StructField("request_id", LongType()),
    StructField("keyword", StringType()),
    StructField("line_no", LongType()),
    StructField("radius_m", IntegerType()),
    StructField("open_now", BooleanType()),
    StructField("status", StringType()),
    StructField("results", ArrayType(SEARCH_HIT_TYPE)),
    StructField("fetched_at", TimestampType()),
])

DETAIL_RESULT_TYPE = StructType([
    StructField("name", StringType()),
    StructField("types", ArrayType(StringType())),
    StructField("geometry", StructType([
        StructField("location", StructType([
            StructField("lat", DoubleType()),
            StructField("lng", DoubleType()),
        ])),
    ])),
    StructField("vicinity", StringType()),
    StructField("permanently_closed", BooleanType()),
])

DETAIL_RESPONSES_SCHEMA = StructType([
    StructField("place_id", StringType()),
    StructField("status", StringType()),
    StructField("result", DETAIL_RESULT_TYPE),
    StructField("fetched_at", TimestampType()),
])

DENIED_TYPES_SCHEMA = StructType([StructField("type_name", StringType())])

SCHEMAS = {
    "company_listing": COMPANY_LISTING_SCHEMA,
    "city_lines": CITY_LINES_SCHEMA,
    "places": PLACES_SCHEMA,
    "search_responses": SEARCH_RESPONSES_SCHEMA,
    "detail_responses": DETAIL_RESPONSES_SCHEMA,
    "denied_types": DENIED_TYPES_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy access to the raw tables of one folder: ``Tables(spark, folder).places``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
