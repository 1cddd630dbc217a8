"""Jobs over the stored search and details response logs.

Ingest jobs write their tables (hits, quarantine, current details) and
return them; the monitoring jobs report on the logs themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.functions.scores import score_pairs
from sitelens.functions.text import unquote
from sitelens.operators import locations as L
from sitelens.operators.approx import approx_distinct_per_key
from sitelens.operators.ranking import greatest_before
from sitelens.session import fresh_dir
from sitelens.sources import responses as R
from sitelens.sources.store import (DETAIL_TABLE_SCHEMA, read_current, write_next_version,
                                    write_table)
from sitelens.sources.tables import Tables

DETAIL_FIELDS = ["status", "name", "types", "lat", "lng", "vicinity", "permanently_closed"]


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).search_responses


def _details(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).detail_responses


def current_details(spark: SparkSession, folder: str) -> DataFrame:
    """Latest flattened details per place, computed from the whole details log."""
    return R.latest_details(R.scan_detail_responses(_details(spark, folder)))


def usable_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Ingested hits: one delivery per request, OK only, NULL place_id or name quarantined."""
    hits, _ = R.ingest_search_responses(_responses(spark, folder))
    return hits


def scan_search_responses(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored hit of every response, repeats and statuses kept."""
    return R.scan_search_responses(_responses(spark, folder))


def scan_detail_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored details response, flattened."""
    return R.scan_detail_responses(_details(spark, folder))


def ingest_search_responses(spark: SparkSession, folder: str, hits_path: str | None = None,
                            quarantine_path: str | None = None) -> DataFrame:
    """Write the hits table and its quarantine; return the hits table.

    Paths default to new folders under the session's shared checkpoint folder.
    """
    hits, quarantine = R.ingest_search_responses(_responses(spark, folder))
    write_table(quarantine, quarantine_path or fresh_dir(spark, "hit_quarantine"))
    return write_table(hits.select(*R.HIT_COLUMNS), hits_path or fresh_dir(spark, "hits"))


def ingest_detail_responses(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Upsert the details log into the current details table at ``table_dir``.

    The table is a folder of snapshots; the merge reads the newest one, keeps
    the newest fetch per place and writes the next snapshot.  Re-running with
    the same rows yields an equal table.
    """
    table_dir = table_dir or fresh_dir(spark, "details")
    current = read_current(spark, table_dir, DETAIL_TABLE_SCHEMA)
    merged = R.merge_details(current, R.scan_detail_responses(_details(spark, folder)))
    path = write_next_version(merged, table_dir)
    return spark.read.schema(DETAIL_TABLE_SCHEMA).parquet(path)


def details_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each ingested hit with its place's latest details; hits without details are dropped."""
    hits = usable_hits(spark, folder)
    d = current_details(spark, folder)
    joined = hits.join(d.withColumnRenamed("name", "detail_name"), "place_id", "inner")
    return joined.select("request_id", "hit_rank", "place_id", F.col("name").alias("hit_name"),
                         "detail_name", F.col("status").alias("detail_status"),
                         "types", "lat", "lng")


def ok_hits_with_details(spark: SparkSession, folder: str) -> DataFrame:
    """Hits of OK responses (one delivery each) whose latest details exist and are OK."""
    hits = R.explode_ok_hits(R.one_delivery(_responses(spark, folder)))
    joined = L.join_details(hits, current_details(spark, folder), "inner")
    return joined.where(L.details_ok())


def filter_response_status(spark: SparkSession, folder: str) -> DataFrame:
    """Hits of OK responses whose latest details answer is OK."""
    return ok_hits_with_details(spark, folder).select(
        "request_id", "hit_rank", "place_id", "keyword", "line_no")


def project_location_record(spark: SparkSession, folder: str) -> DataFrame:
    """The output record of every hit with OK details, defaults applied."""
    projected = L.project_record(ok_hits_with_details(spark, folder))
    return projected.select("request_id", "hit_rank", "companyKeyword", "lat", "lon",
                            "resultName", "types", "vicinity")


def quarantine_invalid_records(spark: SparkSession, folder: str,
                               quarantine_path: str | None = None) -> DataFrame:
    """Every hit with OK details, with its reject reason and warning.

    Rejected rows are written to a quarantine table; the run continues with
    the valid ones (NULL reason).
    """
    checked = ok_hits_with_details(spark, folder).select(
        "request_id", "hit_rank", "place_id",
        L.reject_reason().alias("reject_reason"), L.record_warning().alias("warning"))
    write_table(checked.where(F.col("reject_reason").isNotNull()),
                quarantine_path or fresh_dir(spark, "record_quarantine"))
    return checked


def filter_permanently_closed(spark: SparkSession, folder: str) -> DataFrame:
    """Places with OK details that are not permanently closed."""
    d = current_details(spark, folder).where(F.col("status") == "OK")
    return d.where(~F.coalesce(F.col("permanently_closed"), F.lit(False))).select(
        "place_id", "name", "permanently_closed")


def filter_irrelevant_types(spark: SparkSession, folder: str) -> DataFrame:
    """Places with OK details and a type list free of denied types."""
    d = current_details(spark, folder).where((F.col("status") == "OK") & F.col("types").isNotNull())
    flagged = L.with_denied_flag(d, Tables(spark, folder).denied_types, "types")
    return flagged.where(~F.col("denied")).select("place_id", "types")


def unquote_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct stored keyword with its double quotes removed."""
    return (_responses(spark, folder).select("keyword").distinct()
            .select("keyword", unquote("keyword").alias("companyName")))


def utc_date(ts: str) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def response_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and returned hits per UTC day and status, one delivery per request."""
    r = R.one_delivery(_responses(spark, folder))
    n_hits = F.when(F.col("results").isNull(), F.lit(0)).otherwise(F.size("results"))
    return (r.groupBy(utc_date("fetched_at").alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("requests"), F.sum(n_hits).cast("bigint").alias("hits")))


def place_detail_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Fetches whose flattened details differ from the previous fetch of the same place.

    Fetches of one place form a small group; ties on fetched_at are broken by
    the field values so the result is deterministic.
    """
    flat = R.scan_detail_responses(_details(spark, folder)).distinct()
    order = [F.col("fetched_at"), *[F.col(c).asc_nulls_first() for c in DETAIL_FIELDS]]
    w = Window.partitionBy("place_id").orderBy(*order)
    prev = flat.select("place_id", "fetched_at", *DETAIL_FIELDS,
                       *[F.lag(c).over(w).alias(f"_p_{c}") for c in DETAIL_FIELDS],
                       F.row_number().over(w).alias("_n"))
    diffs = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_p_{c}")), F.lit(c)) for c in DETAIL_FIELDS])
    changed = F.array_sort(F.array_compact(diffs))
    return (prev.where(F.col("_n") > 1).select("place_id", "fetched_at", changed.alias("changed"))
            .where(F.size("changed") > 0))


def repeated_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Request ids delivered more than once and whether all copies are equal.

    All copies are equal exactly when the smallest and largest row of the
    group are equal, which needs no list of the copies.
    """
    r = _responses(spark, folder)
    row = F.struct(*r.columns)
    grouped = r.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return grouped.where(F.col("copies") >= 2).select(
        "request_id", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))


def stale_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Responses older than a response logged earlier (smaller request_id) for the same request."""
    r = R.one_delivery(_responses(spark, folder)).select("request_id", "keyword", "line_no", "fetched_at")
    with_prev = greatest_before(r, ["keyword", "line_no"], "request_id", "fetched_at", "_newest_before")
    late = with_prev.where(F.col("_newest_before") > F.col("fetched_at"))
    return late.select("request_id", "keyword", "line_no", "fetched_at",
                       (F.unix_micros("_newest_before") - F.unix_micros("fetched_at")).alias("lateness_us"))


def details_refetch_queue(spark: SparkSession, folder: str, max_age_days: int = 14) -> DataFrame:
    """Matched places whose details are missing, failed, or older than the cut-off.

    The cut-off is ``max_age_days`` before the newest fetch in the details log.
    """
    hits = score_pairs(usable_hits(spark, folder), "keyword", "name", ("token_set",), above=80.0)
    places = hits.where(F.col("token_set") > 80).select("place_id").distinct()
    latest = current_details(spark, folder).select(
        "place_id", F.col("status").alias("d_status"), F.col("fetched_at").alias("d_fetched_at"))
    # One scalar: the newest fetch time of the whole log.
    newest = _details(spark, folder).agg(F.max("fetched_at")).first()[0]
    joined = places.join(latest, "place_id", "left")
    if newest is None:
        cutoff = F.lit(None).cast("timestamp")
    else:
        cutoff = F.lit(newest) - F.make_dt_interval(F.lit(int(max_age_days)))
    reason = (F.when(F.col("d_fetched_at").isNull(), F.lit("missing"))
              .when(~F.coalesce(F.col("d_status") == "OK", F.lit(False)), F.lit("failed"))
              .when(F.col("d_fetched_at") < cutoff, F.lit("stale")))
    return joined.select("place_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def approx_distinct_places(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct places among each keyword's stored hits."""
    hits = R.scan_search_responses(_responses(spark, folder))
    return approx_distinct_per_key(hits, "keyword", "place_id", out="est_places")
