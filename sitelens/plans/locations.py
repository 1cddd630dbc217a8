"""The location job: from search hits and place details to per-company results.

Hits come either from stored search responses (:func:`response_hits`) or
from a search over the place corpus (see :mod:`sitelens.plans.corpus`).
Either way they go through the same stages:

1. name match: token-set score of keyword against hit name above a threshold;
2. details: the place's latest details exist and are OK;
3. validity: details name, types, lat and lng are present (else quarantine);
4. open: not permanently closed;
5. relevant: no denied type;
6. dedup per company and coordinate, in (line_no, hit_rank) order.

:func:`staged_hits` computes every stage as a flag in one pass, so the
result, the quarantine and the per-stage funnel share one plan.  The
"as coded" options stop early: a request stops at
its first mismatching hit or incomplete record, and duplicates are found by
latitude alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions.scores import score_pairs
from sitelens.operators import locations as L
from sitelens.session import staged
from sitelens.sources.responses import explode_ok_hits, split_hits

RECORD_COLUMNS = ["keyword", "line_no", "hit_rank", "place_id", "companyKeyword", "lat", "lon",
                  "resultName", "types", "vicinity"]


@dataclass(frozen=True)
class LocationOptions:
    """Parameters of the location job.

    ``stop_at_mismatch``: a request keeps only hits ranked before its first
    name mismatch.  ``stop_at_error``: a hit with OK but incomplete details
    also ends its request.  ``dedup_on``: coordinate columns of the duplicate
    key.  ``city_limit``: keep only requests among the first ``city_limit``
    searched line numbers (``None`` keeps all).  ``keep_unmatched``: staged hits
    include those whose name doesn't match, to be counted.
    """

    radius_m: int | None = 50_000
    open_now: bool | None = False
    threshold: float = 80.0
    stop_at_mismatch: bool = False
    stop_at_error: bool = False
    dedup_on: tuple[str, ...] = ("lat", "lon")
    city_limit: int | None = None
    keep_unmatched: bool = False


AS_CODED = LocationOptions(stop_at_mismatch=True, stop_at_error=True, dedup_on=("lat",),
                           city_limit=21)


def searched_keywords(responses: DataFrame, options: LocationOptions = LocationOptions()) -> DataFrame:
    """Distinct keywords searched with the job's radius and open-now flag, any status."""
    r = responses
    if options.radius_m is not None:
        r = r.where(F.col("radius_m") == options.radius_m)
    if options.open_now is not None:
        r = r.where(F.col("open_now") == options.open_now)
    return r.select("keyword").distinct()


def _first_searched_lines(responses: DataFrame, options: LocationOptions) -> DataFrame:
    r = responses
    if options.radius_m is not None:
        r = r.where(F.col("radius_m") == options.radius_m)
    if options.open_now is not None:
        r = r.where(F.col("open_now") == options.open_now)
    lines = r.select("line_no").distinct().orderBy("line_no").limit(int(options.city_limit))
    # At most city_limit rows.
    return F.broadcast(lines)


def response_hits(responses: DataFrame, options: LocationOptions = LocationOptions()
                  ) -> tuple[DataFrame, DataFrame]:
    """(usable hits, hit quarantine) of the chosen response per (keyword, line_no)."""
    kept = L.latest_response_per_request(responses, options.radius_m, options.open_now)
    if options.city_limit is not None:
        kept = kept.join(_first_searched_lines(responses, options), "line_no", "left_semi")
    return split_hits(explode_ok_hits(kept))


def staged_hits(hits: DataFrame, details: DataFrame, denied_types: DataFrame,
                options: LocationOptions = LocationOptions()) -> DataFrame:
    """Hits with one boolean per stage: matched, with_details, valid, open, relevant, kept.

    ``hits`` needs keyword, line_no, hit_rank, place_id and name, one row per
    (keyword, line_no, hit_rank);
    ``details`` is the current details table (one row per place).
    """
    matched = F.col("token_set") > F.lit(float(options.threshold))
    scored = score_pairs(hits, "keyword", "name", ("token_set",), above=float(options.threshold)).withColumn(
        "matched", matched).drop("token_set")
    if options.stop_at_mismatch:
        scored = _before_first(scored, ~F.col("matched"))
    elif not options.keep_unmatched:
        scored = scored.where("matched")  # only these need details
    staged = (L.join_details(scored, details, "left")
              .withColumn("with_details", L.details_ok())
              .withColumn("reject_reason", F.when(L.details_ok(), L.reject_reason()))
              .withColumn("warning", F.when(L.details_ok(), L.record_warning())))
    staged = staged.withColumn("valid", F.col("with_details") & F.col("reject_reason").isNull())
    staged = staged.withColumn("open", F.col("valid") & L.not_closed())
    staged = L.with_denied_flag(staged, denied_types)
    staged = staged.withColumn("relevant", F.col("open") & ~F.col("denied"))
    if options.stop_at_error:
        staged = _before_first(staged, F.col("matched") & F.col("reject_reason").isNotNull(), keep_it=True)
    return staged.withColumn("kept", F.col("matched") & F.col("relevant"))


def _before_first(hits: DataFrame, stop: Column, keep_it: bool = False) -> DataFrame:
    """Each request's hits ranked before its first one where ``stop`` holds, and that one if ``keep_it``."""
    # Requests hold at most one page of hits, so this window's groups are small.
    upto = Window.partitionBy("keyword", "line_no").orderBy("hit_rank").rowsBetween(
        Window.unboundedPreceding, -1 if keep_it else Window.currentRow)
    stopped = F.coalesce(F.max(stop.cast("int")).over(upto), F.lit(0))
    return hits.withColumn("_stopped", stopped).where(F.col("_stopped") == 0).drop("_stopped")


def materialize(df: DataFrame) -> DataFrame:
    """Hits or staged hits, written once to the shared folder and read back.

    Scoring reads the hits twice (distinct name pairs, then the join back),
    and the result, the quarantine and the reports all read the staged hits.
    Each is computed once, later steps read only the columns they need, and a lost
    executor does not repeat the search or the scoring.
    """
    return staged(df, "location_hits")


def undeduped_records(staged: DataFrame) -> DataFrame:
    """Location records of the hits that passed every stage, before the coordinate dedup."""
    kept = staged.where("kept").select(
        "keyword", "line_no", "hit_rank", "place_id", "d_name", "d_types", "d_lat", "d_lng",
        "d_vicinity")
    return L.project_record(kept).select(*RECORD_COLUMNS)


def records_from_staged(staged: DataFrame, options: LocationOptions = LocationOptions()) -> DataFrame:
    """Deduplicated location records of the hits that passed every stage."""
    return L.dedup_locations(undeduped_records(staged), options.dedup_on)


def record_quarantine(staged: DataFrame) -> DataFrame:
    """Matched hits whose OK details are incomplete, with the reason."""
    ids = ["request_id"] if "request_id" in staged.columns else []
    return staged.where(F.col("matched") & F.col("reject_reason").isNotNull()).select(
        *ids, "keyword", "line_no", "hit_rank", "place_id", "reject_reason")


def nearby_locations(responses: DataFrame, details: DataFrame, denied_types: DataFrame,
                     options: LocationOptions = LocationOptions()) -> tuple[DataFrame, DataFrame]:
    """(location records, quarantined hits) from stored search responses and current details."""
    hits, _ = response_hits(responses, options)
    staged = materialize(staged_hits(materialize(hits), details, denied_types, options))
    return records_from_staged(staged, options), record_quarantine(staged)


def filter_funnel(staged: DataFrame, records: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per keyword, the hits left after each stage; 0 where nothing remains."""
    stage_counts = staged.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if("matched").alias("matched"),
        F.count_if(F.col("matched") & F.col("with_details")).alias("with_details"),
        F.count_if(F.col("matched") & F.col("valid")).alias("valid"),
        F.count_if(F.col("matched") & F.col("open")).alias("open"),
        F.count_if("kept").alias("relevant"))
    located = records.groupBy("keyword").agg(F.count(F.lit(1)).alias("located"))
    cols = ["hits", "matched", "with_details", "valid", "open", "relevant", "located"]
    out = keywords.join(stage_counts, "keyword", "left").join(located, "keyword", "left")
    return out.select("keyword", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
