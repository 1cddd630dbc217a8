"""From search hits and place details to location records and per-company results.

A hit becomes a location when its name matches the keyword, its latest
details are OK and complete, the place is not permanently closed and carries
no denied type.  Records are deduplicated per company and coordinate, then
nested per company in discovery order ``(line_no, hit_rank)``.

"Keep the first row per key" is written as ``min`` over a struct led by the
ordering columns: it aggregates partially before the shuffle, so a company
with a very large share of the hits is reduced map-side instead of being
sorted inside one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.functions.text import is_blank, strip, unquote
from sitelens.sources.store import LOCATION_LIST_TYPE

RECORD_FIELDS = ["companyKeyword", "lat", "lon", "resultName", "types", "vicinity"]


def latest_response_per_request(responses: DataFrame, radius_m: int | None = 50_000,
                                open_now: bool | None = False,
                                statuses=("OK", "ZERO_RESULTS")) -> DataFrame:
    """One response per (keyword, line_no): the latest by fetched_at, ties by larger request_id.

    Only responses with the given radius and open-now flag count, and only
    those with a status in ``statuses``, so a failed retry never hides an
    answer.  Repeated deliveries are identical and collapse here too.
    """
    r = responses
    if radius_m is not None:
        r = r.where(F.col("radius_m") == radius_m)
    if open_now is not None:
        r = r.where(F.col("open_now") == open_now)
    if statuses is not None:
        r = r.where(F.col("status").isin(*statuses))
    cols = r.columns
    newest = r.groupBy("keyword", "line_no").agg(
        F.max_by(F.struct(*cols), F.struct("fetched_at", "request_id")).alias("_r"))
    return newest.select("_r.*")


def join_details(hits: DataFrame, details: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the current details of each hit's place as ``d_*`` columns.

    Details hold one row per place; a place hit very often is handled by
    adaptive skew-join splitting of the hit side.
    """
    d = details.select(
        "place_id",
        F.col("status").alias("d_status"), F.col("name").alias("d_name"),
        F.col("types").alias("d_types"), F.col("lat").alias("d_lat"),
        F.col("lng").alias("d_lng"), F.col("vicinity").alias("d_vicinity"),
        F.col("permanently_closed").alias("d_closed"), F.col("fetched_at").alias("d_fetched_at"))
    return hits.join(d, "place_id", how)


def details_ok() -> F.Column:
    return F.col("d_status").isNotNull() & (F.col("d_status") == "OK")


def reject_reason() -> F.Column:
    """First failing check of a record, NULL for a valid one."""
    return (F.when(F.col("d_name").isNull(), F.lit("null_name"))
            .when(F.col("d_types").isNull(), F.lit("null_types"))
            .when(F.col("d_lat").isNull(), F.lit("null_lat"))
            .when(F.col("d_lng").isNull(), F.lit("null_lon"))
            .when(F.col("keyword").isNull(), F.lit("null_keyword")))


def record_warning() -> F.Column:
    return (F.when(is_blank("d_name"), F.lit("blank_name"))
            .when(F.size("d_types") == 0, F.lit("empty_types")))


def not_closed() -> F.Column:
    return ~F.coalesce(F.col("d_closed"), F.lit(False))


def with_denied_flag(df: DataFrame, denied_types: DataFrame, types_col: str = "d_types") -> DataFrame:
    """Add ``denied``: whether any (non-NULL) element of the types is a denied type.

    The denied list is a short configuration table and enters the plan as one value.
    """
    denied = denied_types.agg(F.collect_set("type_name")).scalar()
    return df.withColumn("denied", F.coalesce(F.arrays_overlap(F.array_compact(types_col), denied), F.lit(False)))


def project_record(df: DataFrame) -> DataFrame:
    """Add the output record columns from the keyword and the ``d_*`` details columns."""
    return df.select(
        "*",
        unquote("keyword").alias("companyKeyword"),
        F.col("d_lat").alias("lat_"), F.col("d_lng").alias("lon_"),
        F.lower(strip("d_name")).alias("resultName"),
        F.coalesce(F.col("d_types"), F.array().cast("array<string>")).alias("types"),
        F.coalesce(F.col("d_vicinity"), F.lit("N/A")).alias("vicinity"),
    ).withColumnRenamed("lat_", "lat").withColumnRenamed("lon_", "lon")


def keep_first(df: DataFrame, key_cols: list[str], order_cols: list[str]) -> DataFrame:
    """The row with the smallest ``order_cols`` per ``key_cols`` (partial aggregation)."""
    rest = [c for c in df.columns if c not in key_cols and c not in order_cols]
    first = df.groupBy(*key_cols).agg(F.min(F.struct(*order_cols, *rest)).alias("_f"))
    return first.select(*key_cols, *[F.col(f"_f.{c}").alias(c) for c in order_cols + rest]
                        ).select(*df.columns)


def dedup_locations(records: DataFrame, on: tuple[str, ...] = ("lat", "lon")) -> DataFrame:
    """First record (smallest line_no, hit_rank) per keyword and coordinate key."""
    return keep_first(records, ["keyword", *on], ["line_no", "hit_rank"])


def dedup_records(records: DataFrame) -> DataFrame:
    """First record per keyword, resultName, ordered types and coordinates."""
    return keep_first(records, ["keyword", "resultName", "types", "lat", "lon"],
                      ["line_no", "hit_rank"])


def record_struct() -> F.Column:
    return F.struct(
        F.col("companyKeyword"),
        F.struct(F.col("lat"), F.col("lon")).alias("geometry"),
        F.col("resultName"), F.col("types"), F.col("vicinity"))


def nest_records(records: DataFrame, order: tuple[str, ...] = ("line_no", "hit_rank")) -> DataFrame:
    """(keyword, queryResultList) with each keyword's records in the given order."""
    collected = records.groupBy("keyword").agg(
        F.collect_list(F.struct(*order, record_struct().alias("r"))).alias("_l"))
    return collected.select(
        "keyword",
        F.transform(F.array_sort("_l"), lambda e: e["r"]).cast(LOCATION_LIST_TYPE)
        .alias("queryResultList"))


def nest_locations(keywords: DataFrame, records: DataFrame) -> DataFrame:
    """One row per keyword, with an empty list for keywords without records."""
    nested = nest_records(records)
    empty = F.array().cast(LOCATION_LIST_TYPE)
    return (keywords.select("keyword").distinct().join(nested, "keyword", "left")
            .select("keyword", unquote("keyword").alias("companyName"),
                    F.coalesce(F.col("queryResultList"), empty).alias("queryResultList")))


def filter_nonempty_companies(nested: DataFrame) -> DataFrame:
    """Companies with at least one location, in the output file's two columns."""
    return nested.where(F.size("queryResultList") > 0).select("companyName", "queryResultList")


def compare_results(a: DataFrame, b: DataFrame) -> DataFrame:
    """Per companyName: 'same', 'differs', 'only_a' or 'only_b', with both list lengths.

    Lists are equal when they hold equal elements in the same order, NULLs
    equal.  Only a fixed-size digest of each list is shuffled for the join.
    """
    def digest(df, tag):
        return df.select(
            "companyName",
            F.sha2(F.to_json(F.struct(F.col("queryResultList").alias("l"))), 256).alias(f"h_{tag}"),
            F.size("queryResultList").cast("bigint").alias(f"n_{tag}"))

    j = digest(a, "a").join(digest(b, "b"), "companyName", "full_outer")
    state = (F.when(F.col("h_a").isNull(), F.lit("only_b"))
             .when(F.col("h_b").isNull(), F.lit("only_a"))
             .when(F.col("h_a") == F.col("h_b"), F.lit("same"))
             .otherwise(F.lit("differs")))
    return j.select("companyName", state.alias("state"),
                    F.coalesce("n_a", F.lit(0)).cast("bigint").alias("n_a"),
                    F.coalesce("n_b", F.lit(0)).cast("bigint").alias("n_b"))
