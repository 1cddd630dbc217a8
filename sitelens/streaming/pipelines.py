"""Streaming ingest of the response logs and continuous company locations.

Each ``run_*`` function starts (or resumes, from ``checkpoint``) a streaming
query over the files under a source path, processes what is available, and
returns when the query stops.  ``max_files_per_trigger`` bounds each
micro-batch.  Each ``read_*`` function returns the current table from the
output folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from sitelens.operators import locations as L
from sitelens.plans.locations import LocationOptions, records_from_staged, staged_hits
from sitelens.sources import responses as R
from sitelens.sources.store import COMPANY_LOCATIONS_SCHEMA, is_file, DETAIL_TABLE_SCHEMA, LOCATION_LIST_TYPE
from sitelens.sources.tables import DETAIL_RESPONSES_SCHEMA, SEARCH_RESPONSES_SCHEMA, read_table
from sitelens.streaming.logs import latest_per_key, read_log, read_log_rows, write_batch

# The ingested hits table.
HIT_SCHEMA = StructType([SEARCH_RESPONSES_SCHEMA[c] for c in
                         ("request_id", "keyword", "line_no", "radius_m", "open_now", "fetched_at")]
                        + [StructField("hit_rank", IntegerType()), StructField("place_id", StringType()),
                           StructField("name", StringType())])


@dataclass(frozen=True)
class StreamRun:
    """Where a stream keeps its output and checkpoint, and how much one batch reads."""

    out: str
    checkpoint: str
    max_files_per_trigger: int | None = None


def _read_stream(spark: SparkSession, path: str, schema: StructType, run: StreamRun) -> DataFrame:
    """A file stream over ``path``: a folder of parquet files, or one file read from its folder."""
    reader = spark.readStream.schema(schema)
    if run.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(run.max_files_per_trigger))
    if is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(query_writer, run: StreamRun) -> None:
    query = (query_writer.option("checkpointLocation", run.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- search hits ---------------------------------------------------------------------

def run_search_hits(spark: SparkSession, source: str, run: StreamRun) -> None:
    """Ingest search responses: one delivery per request_id across all batches.

    The set of seen request ids is streaming state in the checkpoint, so a
    copy arriving in a later batch is dropped too.
    """
    stream = _read_stream(spark, source, SEARCH_RESPONSES_SCHEMA, run).dropDuplicates(["request_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            hits, quarantine = R.split_hits(R.explode_ok_hits(batch))
            write_batch(hits.select(*R.HIT_COLUMNS), f"{run.out}/hits", batch_id)
            write_batch(quarantine, f"{run.out}/quarantine", batch_id)
        finally:
            batch.unpersist()

    _run(stream.writeStream.foreachBatch(write), run)


def read_search_hits(spark: SparkSession, out: str) -> DataFrame:
    """The hits table: every batch's hits."""
    return read_log_rows(spark, f"{out}/hits", HIT_SCHEMA)


def read_hit_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Quarantined hits of every batch."""
    return spark.read.parquet(f"{out}/quarantine").drop("batch_id")


# --- place details -------------------------------------------------------------------

def run_place_details(spark: SparkSession, source: str, run: StreamRun) -> None:
    """Keep the newest details per place; the state store holds the current row of every place.

    Each batch emits the places it touched with their current row; an older
    row arriving late leaves the current row as it was.
    """
    flat = R.scan_detail_responses(_read_stream(spark, source, DETAIL_RESPONSES_SCHEMA, run))
    payload = [c for c in R.DETAIL_COLUMNS if c not in ("place_id", "fetched_at")]
    newest = flat.groupBy("place_id").agg(F.max(F.struct("fetched_at", *payload)).alias("d"))
    current = newest.select("place_id", *[F.col(f"d.{c}").alias(c) for c in payload],
                            F.col("d.fetched_at").alias("fetched_at"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{run.out}/details", batch_id)

    _run(current.writeStream.outputMode("update").foreachBatch(write), run)


def read_place_details(spark: SparkSession, out: str) -> DataFrame:
    """The current details table: the newest fetch per place over all batches."""
    rows = read_log_rows(spark, f"{out}/details", DETAIL_TABLE_SCHEMA)
    return R.latest_details(rows).select(*[f.name for f in DETAIL_TABLE_SCHEMA.fields])


# --- status counts per hour ----------------------------------------------------------

STATUS_HOUR_SCHEMA = StructType([StructField("window_start", TimestampType()),
                                 StructField("status", StringType()),
                                 StructField("requests", LongType())])


def run_status_by_hour(spark: SparkSession, source: str, run: StreamRun) -> None:
    """Distinct requests per UTC hour of fetch time and status, updated by late rows.

    There is no watermark: a row days late still updates its own hour.  The
    window and status groups are few, so their state stays small; the
    repeated-delivery keys are the state that grows with the log.
    """
    stream = _read_stream(spark, source, SEARCH_RESPONSES_SCHEMA, run).dropDuplicates(["request_id"])
    counts = (stream.groupBy(F.window("fetched_at", "1 hour").alias("w"), "status")
              .agg(F.count(F.lit(1)).alias("requests"))
              .select(F.col("w.start").alias("window_start"), "status", "requests"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{run.out}/counts", batch_id)

    _run(counts.writeStream.outputMode("update").foreachBatch(write), run)


def read_status_by_hour(spark: SparkSession, out: str) -> DataFrame:
    """Latest count per (window_start, status); NULL status is its own group."""
    log = read_log(spark, f"{out}/counts", STATUS_HOUR_SCHEMA)
    marked = log.withColumn("_status_null", F.col("status").isNull())
    latest = latest_per_key(marked, ["window_start", "status", "_status_null"])
    return latest.select("window_start", "status", F.col("requests").cast("bigint"))


# --- company locations ---------------------------------------------------------------

_ENVELOPE_SEARCH = [f.name for f in SEARCH_RESPONSES_SCHEMA.fields]
_ENVELOPE_DETAIL = [f.name for f in DETAIL_RESPONSES_SCHEMA.fields]
RESULT_SCHEMA = StructType([StructField("keyword", StringType())] + list(COMPANY_LOCATIONS_SCHEMA.fields))


def _envelope(spark: SparkSession, search_source: str, detail_source: str, run: StreamRun) -> DataFrame:
    search = _read_stream(spark, search_source, SEARCH_RESPONSES_SCHEMA, run).withColumn(
        "_kind", F.lit("search"))
    details = _read_stream(spark, detail_source, DETAIL_RESPONSES_SCHEMA, run).withColumn(
        "_kind", F.lit("details"))
    return search.unionByName(details, allowMissingColumns=True)


def recompute_keywords(responses: DataFrame, details_log: DataFrame, denied_types: DataFrame,
                       keywords: DataFrame, options: LocationOptions = LocationOptions()) -> DataFrame:
    """Nested result rows (keyword, companyName, queryResultList) of the given keywords.

    Everything in the location job is per keyword, so recomputing only the
    keywords a batch touched, from the whole logs, gives the batch answer.
    """
    from sitelens.plans.locations import response_hits, searched_keywords

    mine = responses.join(keywords, "keyword", "left_semi")
    hits, _ = response_hits(mine, options)
    places = hits.select("place_id").distinct()
    details = R.latest_details(details_log.join(places, "place_id", "left_semi"))
    staged = staged_hits(hits, details, denied_types, options)
    records = records_from_staged(staged, options)
    nested = L.nest_locations(searched_keywords(mine, options), records)
    return nested.select("keyword", "companyName", F.col("queryResultList").cast(LOCATION_LIST_TYPE))


def run_locations(spark: SparkSession, search_source: str, detail_source: str, denied_types: DataFrame,
                  run: StreamRun, options: LocationOptions = LocationOptions()) -> None:
    """Keep the per-company locations current as both response logs grow.

    Each batch appends its rows to the two logs, finds the keywords it can
    change (its own search keywords, and keywords whose hits point at places
    with new details), recomputes those keywords from the whole logs and
    writes their rows, an empty list included, as the batch's result.
    """
    stream = _envelope(spark, search_source, detail_source, run)
    flat_detail_cols = R.DETAIL_COLUMNS

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            search_rows = batch.where(F.col("_kind") == "search").select(*_ENVELOPE_SEARCH)
            detail_rows = R.scan_detail_responses(
                batch.where(F.col("_kind") == "details").select(*_ENVELOPE_DETAIL)).select(*flat_detail_cols)
            write_batch(search_rows, f"{run.out}/log/search", batch_id)
            write_batch(detail_rows, f"{run.out}/log/details", batch_id)
            responses = read_log_rows(spark, f"{run.out}/log/search", SEARCH_RESPONSES_SCHEMA)
            details_log = read_log_rows(spark, f"{run.out}/log/details", DETAIL_TABLE_SCHEMA)
            new_places = detail_rows.select("place_id").distinct()
            touched_by_details = (R.scan_search_responses(responses)
                                  .join(new_places, "place_id", "left_semi").select("keyword"))
            keywords = search_rows.select("keyword").unionByName(touched_by_details).distinct()
            result = recompute_keywords(responses, details_log, denied_types, keywords, options)
            write_batch(result, f"{run.out}/result", batch_id)
        finally:
            batch.unpersist()

    _run(stream.writeStream.foreachBatch(write), run)


def read_locations(spark: SparkSession, out: str) -> DataFrame:
    """Current per-company result: each keyword's latest rows, companies without locations left out."""
    log = read_log(spark, f"{out}/result", RESULT_SCHEMA)
    latest = latest_per_key(log, ["keyword"])
    return L.filter_nonempty_companies(latest)


def denied_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "denied_types")
