"""Stored answers of the places search and details services, as flat tables.

Search responses hold a ranked ``results`` array per request; details hold a
nested ``result`` struct per fetch.  These functions flatten them, drop
repeated deliveries, quarantine unusable hits and keep the latest details per
place.  "Latest" is a ``max`` over a struct led by ``fetched_at``: it is
order-independent (so any batching gives the same table) and is computed with
partial aggregation, so a place fetched very often does not land whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIT_COLUMNS = ["request_id", "keyword", "line_no", "radius_m", "open_now", "fetched_at",
               "hit_rank", "place_id", "name"]

DETAIL_COLUMNS = ["place_id", "status", "name", "types", "lat", "lng", "vicinity",
                  "permanently_closed", "fetched_at"]


def scan_search_responses(responses: DataFrame) -> DataFrame:
    """One row per element of ``results``, any status; hit_rank is 1-based.

    NULL or empty result lists give no rows; repeated deliveries are kept.
    """
    exploded = responses.select(
        "request_id", "keyword", "line_no", "status",
        F.posexplode("results").alias("pos", "hit"))
    return exploded.select(
        "request_id", "keyword", "line_no", "status",
        (F.col("pos") + 1).cast("int").alias("hit_rank"),
        F.col("hit.place_id").alias("place_id"),
        F.col("hit.name").alias("name"))


def one_delivery(responses: DataFrame) -> DataFrame:
    """Keep one row per request_id; repeated deliveries are identical copies."""
    return responses.dropDuplicates(["request_id"])


def explode_ok_hits(responses: DataFrame) -> DataFrame:
    """Ranked hits of the OK responses, with NULL place_id or name still present."""
    ok = responses.where(F.col("status") == "OK")
    exploded = ok.select(
        "request_id", "keyword", "line_no", "radius_m", "open_now", "fetched_at",
        F.posexplode("results").alias("pos", "hit"))
    return exploded.select(
        "request_id", "keyword", "line_no", "radius_m", "open_now", "fetched_at",
        (F.col("pos") + 1).cast("int").alias("hit_rank"),
        F.col("hit.place_id").alias("place_id"),
        F.col("hit.name").alias("name"))


def usable_hit() -> F.Column:
    return F.col("place_id").isNotNull() & F.col("name").isNotNull()


def split_hits(hits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable hits, quarantined hits with a reason)."""
    good = hits.where(usable_hit())
    bad = hits.where(~usable_hit()).select(
        "request_id", "hit_rank", "keyword", "line_no", "place_id", "name",
        F.when(F.col("place_id").isNull() & F.col("name").isNull(), F.lit("null_hit"))
        .when(F.col("place_id").isNull(), F.lit("null_place_id"))
        .otherwise(F.lit("null_name")).alias("reason"))
    return good, bad


def ingest_search_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean hits table and hit quarantine from the raw search response log.

    One delivery per request_id, status OK only, one row per result element
    with a 1-based hit_rank.  Hits with a NULL place_id or name (a NULL element
    counts as both) go to the quarantine, not to the hits.
    """
    return split_hits(explode_ok_hits(one_delivery(responses)))


def scan_detail_responses(details: DataFrame) -> DataFrame:
    """Flatten every stored details response; fields under a NULL parent are NULL."""
    return details.select(
        "place_id", "status",
        F.col("result.name").alias("name"),
        F.col("result.types").alias("types"),
        F.col("result.geometry.location.lat").alias("lat"),
        F.col("result.geometry.location.lng").alias("lng"),
        F.col("result.vicinity").alias("vicinity"),
        F.col("result.permanently_closed").alias("permanently_closed"),
        "fetched_at")


def latest_details(flat_details: DataFrame) -> DataFrame:
    """The newest fetch per place_id from flattened detail rows.

    A later fetch replaces every field, including turning a value to NULL.
    Among differing rows with the same newest ``fetched_at`` the largest row
    wins, so the result never depends on input order or batching.
    """
    payload = [c for c in DETAIL_COLUMNS if c not in ("place_id", "fetched_at")]
    newest = (flat_details.groupBy("place_id")
              .agg(F.max(F.struct("fetched_at", *payload)).alias("d")))
    return newest.select("place_id", *[F.col(f"d.{c}").alias(c) for c in payload],
                         F.col("d.fetched_at").alias("fetched_at"))


def merge_details(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert flattened detail rows into a current details table by place_id."""
    rows = updates.select(*DETAIL_COLUMNS)
    if current is not None:
        rows = current.select(*DETAIL_COLUMNS).unionByName(rows)
    return latest_details(rows)
