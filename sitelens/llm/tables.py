"""Readers of the raw text tables, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitelens.session import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

#: A word is a run of characters other than ASCII white space.
WHITE_SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def read_text_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``, columns bound by name."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
