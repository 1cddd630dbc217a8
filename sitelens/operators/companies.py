"""Cleaning, sampling and normalising the company listing.

Column names are arguments with the listing's defaults.  Filters compare the
data as stored: country codes are not upper-cased before comparing, sectors
are matched case-sensitively, and the placeholders ``Undefined`` and ``null``
are matched exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions.text import (PLACEHOLDERS, is_blank, normalize_keyword, remove_literal,
                                     space_words)

COMPANY_COLUMNS = ["company_id", "company_name", "country", "sector", "industry",
                   "sub_industry", "ticker"]


def filter_placeholders(df: DataFrame, column: str = "country") -> DataFrame:
    """Drop rows whose ``column`` is NULL or exactly a placeholder; unknown columns raise."""
    if column not in df.columns:
        raise ValueError(f"column {column!r} does not exist; columns are {df.columns}")
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(*PLACEHOLDERS))


def filter_country_code(df: DataFrame, column: str = "country") -> DataFrame:
    """Placeholder removal on the country column, then codes of exactly three characters."""
    return filter_placeholders(df, column).where(F.length(column) == 3)


def select_country(df: DataFrame, code: str = "usa", column: str = "country") -> DataFrame:
    """Rows whose stored code equals the upper-cased argument."""
    return df.where(F.col(column) == code.upper())


def select_sector(df: DataFrame, sector: str = "Materials", column: str = "sector") -> DataFrame:
    """Rows whose sector equals ``sector`` exactly."""
    return df.where(F.col(column) == sector)


def word_frequencies(df: DataFrame, column: str = "company_name") -> DataFrame:
    """(word, count) over names split on single spaces; empty words count too.

    ``groupBy().count()`` aggregates partially before the shuffle, so a very
    common word such as ``Inc`` costs one row per map task, not one per name.
    """
    words = df.where(F.col(column).isNotNull()).select(F.explode(space_words(column)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(df: DataFrame, k: int = 3, column: str = "company_name") -> DataFrame:
    """The k most frequent words: count descending, then word by code point.

    The sort and limit plan as a per-partition top-k merged once, so only k rows
    per task move.
    """
    counts = word_frequencies(df, column)
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(max(int(k), 0))
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word"))).cast("int")
    return top.select(rank.alias("rank"), "word", "count")


def remove_common_words(df: DataFrame, k: int = 3, column: str = "company_name",
                        out: str = "clean_name") -> DataFrame:
    """Learn the k most frequent words from ``df`` itself and remove them, ignoring case.

    Order and repeats of the other words are kept.  The words are a value inside
    the plan: the top-k runs first, and its result goes to every task.
    """
    if k <= 0:
        return df.withColumn(out, F.col(column))
    common = top_words(df, k, column).agg(F.collect_set(F.lower("word"))).scalar()
    kept = F.filter(space_words(column), lambda w: ~F.array_contains("_common", F.lower(w)))
    return (df.withColumn("_common", common)
            .withColumn(out, F.when(F.col(column).isNotNull(), F.array_join(kept, " "))).drop("_common"))


def remove_keyword(df: DataFrame, literal: str | None = "Inc", column: str = "company_name",
                   out: str = "cleaned") -> DataFrame:
    """Delete every occurrence of ``literal`` (even inside words), then strip."""
    return df.withColumn(out, remove_literal(column, literal))


def random_sample(df: DataFrame, n: int = 20, seed: int | None = 42,
                  id_column: str = "company_id") -> DataFrame:
    """Exactly min(n, rows) rows, uniform and without replacement.

    With a seed, rows are ordered by the hex MD5 of ``"<seed>:<id>"`` and then
    by id, so the sample is reproducible and independent of partitioning.
    Without a seed, a random order is used.
    """
    if seed is None:
        key = F.rand()
    else:
        key = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string")))
    return (df.withColumn("_sample_key", key)
            .orderBy("_sample_key", id_column).limit(max(int(n), 0)).drop("_sample_key"))


def normalize_keywords(df: DataFrame, column: str = "company_name",
                       id_column: str = "company_id") -> DataFrame:
    """(company_id, keyword) for every non-NULL name."""
    return df.where(F.col(column).isNotNull()).select(
        id_column, normalize_keyword(column).alias("keyword"))


def dedup_companies(df: DataFrame, column: str = "company_name",
                    id_column: str = "company_id") -> DataFrame:
    """One row per exact name, the one with the smallest id; NULL names form one group.

    A ``min`` over a struct led by the id keeps whole rows with partial
    aggregation, so a name repeated millions of times is reduced map-side.
    """
    others = [c for c in df.columns if c not in (id_column, column)]
    first = df.groupBy(column).agg(F.min(F.struct(id_column, *others)).alias("_row"))
    return first.select(F.col(f"_row.{id_column}").alias(id_column), column,
                        *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def keyword_collisions(df: DataFrame, column: str = "company_name") -> DataFrame:
    """Keywords reached from two or more distinct company names."""
    keyed = df.where(F.col(column).isNotNull()).select(
        column, normalize_keyword(column).alias("keyword"))
    return (keyed.groupBy("keyword")
            .agg(F.count_distinct(column).alias("names"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("names") >= 2))


def company_quality_report(df: DataFrame, columns=("company_name", "country", "sector",
                                                   "industry", "sub_industry", "ticker"),
                           country_column: str = "country") -> DataFrame:
    """Per column: rows, NULLs, placeholders, blanks and (for country) bad code lengths.

    One pass over the listing computes every counter; the result is unpivoted
    with ``stack``.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        col = F.col(c)
        aggs += [
            F.count_if(col.isNull()).alias(f"{c}__nulls"),
            F.count_if(col.isin(*PLACEHOLDERS)).alias(f"{c}__placeholders"),
            F.count_if(col.isNotNull() & is_blank(col)).alias(f"{c}__blanks"),
            (F.count_if(col.isNotNull() & ~col.isin(*PLACEHOLDERS) & (F.length(col) != 3))
             if c == country_column else F.lit(0).cast("bigint")).alias(f"{c}__bad_country"),
        ]
    wide = df.agg(*aggs)
    stack = ", ".join(
        f"'{c}', `{c}__nulls`, `{c}__placeholders`, `{c}__blanks`, `{c}__bad_country`"
        for c in columns)
    return wide.selectExpr(
        f"stack({len(columns)}, {stack}) as (column_name, nulls, placeholders, blanks, bad_country)",
        "rows").select("column_name", "rows", "nulls", "placeholders", "blanks", "bad_country")
