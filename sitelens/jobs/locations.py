"""Jobs that turn stored search and details responses into company locations.

All of them share one staged plan (:func:`sitelens.plans.locations.staged_hits`)
over the chosen response per (keyword, city) and the current details table,
so the result, its quarantine and the reports agree by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.text import normalize_keyword, unquote
from sitelens.operators import locations as L
from sitelens.operators.clusters import cluster_points
from sitelens.operators.nearest_centres import nearest_centres
from sitelens.operators.search import within_radius
from sitelens.plans.locations import (AS_CODED, LocationOptions, filter_funnel as _filter_funnel, materialize,
                                      record_quarantine, records_from_staged, response_hits,
                                      searched_keywords, staged_hits, undeduped_records)
from sitelens.session import fresh_dir
from sitelens.sources import store
from sitelens.sources.cities import scan_cities_delimited
from sitelens.sources.responses import latest_details, scan_detail_responses
from sitelens.sources.tables import Tables

DEFAULT_RADIUS_M = 50_000.0
CLUSTER_LINK_M = 100.0


def _staged(spark: SparkSession, folder: str, options: LocationOptions = LocationOptions()) -> DataFrame:
    t = Tables(spark, folder)
    return _staged_rows(t.search_responses, t.detail_responses, t.denied_types, options)


def _staged_rows(searches: DataFrame, details: DataFrame, denied_types: DataFrame,
                 options: LocationOptions = LocationOptions()) -> DataFrame:
    hits, _ = response_hits(searches, options)
    latest = latest_details(scan_detail_responses(details))
    return materialize(staged_hits(materialize(hits), latest, denied_types, options))


def _keywords(spark: SparkSession, folder: str, options: LocationOptions = LocationOptions()) -> DataFrame:
    return searched_keywords(Tables(spark, folder).search_responses, options)


def _records(spark: SparkSession, folder: str, options: LocationOptions = LocationOptions()) -> DataFrame:
    return records_from_staged(_staged(spark, folder, options), options)


def nearby_locations(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Flat, filtered, deduplicated location records; invalid records go to a quarantine table."""
    staged = _staged(spark, folder)
    store.write_table(record_quarantine(staged), quarantine_path or fresh_dir(spark, "record_quarantine"))
    return records_from_staged(staged)


def _located(spark: SparkSession, folder: str, options: LocationOptions, out: str | None,
             name: str) -> DataFrame:
    staged = _staged(spark, folder, options)
    store.write_table(record_quarantine(staged), fresh_dir(spark, f"{name}_quarantine"))
    records = records_from_staged(staged, options)
    nested = L.filter_nonempty_companies(L.nest_locations(_keywords(spark, folder, options), records))
    path = out or fresh_dir(spark, name)
    store.sink_locations_jsonl(nested, path)
    return store.read_locations_jsonl(spark, path)


def locate_companies_from_responses(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Nested per-company locations replayed from stored responses, written as JSON lines."""
    return _located(spark, folder, LocationOptions(), out, "locations")


def locate_companies_as_coded(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """As :func:`locate_companies_from_responses` but stopping early.

    A request stops at its first name mismatch or incomplete record,
    duplicates are found by latitude alone, and only the first 21 searched
    cities count.
    """
    return _located(spark, folder, AS_CODED, out, "locations_as_coded")


def nest_locations(spark: SparkSession, folder: str) -> DataFrame:
    """One row per searched keyword with its records in discovery order ([] when none)."""
    nested = L.nest_locations(_keywords(spark, folder), _records(spark, folder))
    return nested.select("keyword", "companyName", "queryResultList")


def filter_nonempty_companies(spark: SparkSession, folder: str) -> DataFrame:
    """The nested result without companies that have no location."""
    return L.filter_nonempty_companies(L.nest_locations(_keywords(spark, folder), _records(spark, folder)))


def sink_locations_jsonl(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the nested result as JSON lines (overwriting ``out``) and read it back."""
    nested = L.filter_nonempty_companies(L.nest_locations(_keywords(spark, folder), _records(spark, folder)))
    path = out or fresh_dir(spark, "locations_jsonl")
    store.sink_locations_jsonl(nested, path)
    return store.read_locations_jsonl(spark, path)


def location_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Locations per searched keyword, zero included, labelled by the upper-cased keyword."""
    counts = _records(spark, folder).groupBy("keyword").agg(F.count(F.lit(1)).alias("_n"))
    return _keywords(spark, folder).join(counts, "keyword", "left").select(
        "keyword", F.upper("keyword").alias("label"), F.coalesce("_n", F.lit(0)).cast("bigint").alias("locations"))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per searched keyword: label, number of locations and whether any was found."""
    return location_counts(spark, folder).withColumn("found", F.col("locations") > 0)


def companies_without_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Searched keywords for which no location survived."""
    located = _records(spark, folder).select("keyword")
    missing = _keywords(spark, folder).join(located, "keyword", "left_anti")
    return missing.select("keyword", unquote("keyword").alias("companyName"))


def compare_results(spark: SparkSession, folder: str) -> DataFrame:
    """Companies whose default and as-coded results are equal, differ, or exist on one side."""
    def nested(options):
        records = records_from_staged(_staged(spark, folder, options), options)
        return L.filter_nonempty_companies(L.nest_locations(_keywords(spark, folder, options), records))

    return L.compare_results(nested(LocationOptions()), nested(AS_CODED))


def dedup_locations(spark: SparkSession, folder: str) -> DataFrame:
    """First record per keyword and coordinate pair."""
    records = L.dedup_locations(undeduped_records(_staged(spark, folder)))
    return records.select("keyword", "lat", "lon", "line_no", "hit_rank", "place_id")


def dedup_records(spark: SparkSession, folder: str) -> DataFrame:
    """First record per keyword, name, ordered types and coordinates."""
    records = L.dedup_records(undeduped_records(_staged(spark, folder)))
    return records.select("keyword", "resultName", "types", "lat", "lon", "line_no", "hit_rank")


def filter_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyword, hits left after each stage of the location job."""
    staged = _staged(spark, folder, LocationOptions(keep_unmatched=True))
    return _filter_funnel(staged, records_from_staged(staged), _keywords(spark, folder))


def denied_type_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Per denied type, the matched open places (and hits) it removes."""
    staged = _staged(spark, folder)
    dropped = staged.where(F.col("matched") & F.col("open") & F.col("denied"))
    types = dropped.select("place_id", F.explode(F.array_distinct("d_types")).alias("type_name"))
    denied = Tables(spark, folder).denied_types.select("type_name").distinct()
    return (types.join(denied, "type_name", "inner")
            .groupBy("type_name")
            .agg(F.count_distinct("place_id").alias("places"), F.count(F.lit(1)).alias("hits")))


def locations_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Locations and companies per city line where they were first found."""
    per_line = _records(spark, folder).groupBy("line_no").agg(
        F.count(F.lit(1)).alias("locations"), F.count_distinct("keyword").alias("companies"))
    lines = scan_cities_delimited(Tables(spark, folder).city_lines).select("line_no", "city")
    return per_line.join(lines, "line_no", "left").select("line_no", "city", "locations", "companies")


def locations_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Locations and companies per state of the searched city line, as it is written there.

    A record counts for the city whose search found it.  Lines without a state,
    and records of lines that are not in the city file, form one group.
    """
    lines = scan_cities_delimited(Tables(spark, folder).city_lines).select("line_no", "state")
    per_keyword = _records(spark, folder).groupBy("line_no", "keyword").agg(F.count(F.lit(1)).alias("n"))
    return per_keyword.join(lines, "line_no", "left").groupBy("state").agg(
        F.sum("n").alias("locations"), F.count_distinct("keyword").alias("companies"))


def company_city_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per searched keyword: cities searched, cities with a location, and their share."""
    options = LocationOptions()
    r = Tables(spark, folder).search_responses.where(
        (F.col("radius_m") == options.radius_m) & (F.col("open_now") == options.open_now))
    searched = r.groupBy("keyword").agg(F.count_distinct("line_no").alias("searched"))
    with_sites = _records(spark, folder).groupBy("keyword").agg(
        F.count_distinct("line_no").alias("with_sites"))
    out = searched.join(with_sites, "keyword", "left")
    ws = F.coalesce(F.col("with_sites"), F.lit(0)).cast("bigint")
    return out.select("keyword", F.col("searched").cast("bigint"), ws.alias("with_sites"),
                      (ws / F.col("searched")).cast("double").alias("share"))


def nearest_site_per_city(spark: SparkSession, folder: str,
                          radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """For each keyword and searched city, its nearest location within the radius.

    Records meet centres through the grid-cell equi-join keyed also by keyword,
    so no keyword is paired with another keyword's records.
    """
    options = LocationOptions()
    t = Tables(spark, folder)
    searched = (t.search_responses
                .where((F.col("radius_m") == options.radius_m) & (F.col("open_now") == options.open_now))
                .select("keyword", "line_no").distinct())
    centres = scan_cities_delimited(t.city_lines).where("valid").select(
        "line_no", F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"))
    pairs = searched.join(centres, "line_no", "inner")
    records = _records(spark, folder).select("keyword", "place_id", "lat", "lon")
    near = within_radius(records, pairs, radius_m, keys=["keyword"])
    best = near.groupBy("keyword", "line_no").agg(F.min(F.struct("distance_m", "place_id")).alias("_b"))
    return best.select("keyword", "line_no", F.col("_b.place_id").alias("place_id"),
                       F.col("_b.distance_m").alias("distance_m"))


def site_home_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Each location with the city whose centre is nearest, whichever city's search found it.

    All valid city lines of every state count; of lines with the same centre the
    first one does.  Locations without finite coordinates get no city.
    """
    cities = scan_cities_delimited(Tables(spark, folder).city_lines).where("valid")
    sites = _records(spark, folder).select("keyword", "line_no", "hit_rank", "place_id", "lat", "lon")
    nearest = nearest_centres(sites, cities).withColumnRenamed("centre_no", "city_line_no")
    home = nearest.join(cities.select(F.col("line_no").alias("city_line_no"), "city", "state"), "city_line_no")
    return sites.join(home, ["lat", "lon"], "left").select(
        "keyword", "line_no", "hit_rank", "place_id", "city_line_no", "city", "state", "distance_m")


def shared_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Places claimed by two or more companies, with the sorted list of their keywords."""
    pairs = _records(spark, folder).select("place_id", "keyword").distinct()
    return (pairs.groupBy("place_id")
            .agg(F.count(F.lit(1)).alias("companies"), F.array_sort(F.collect_list("keyword")).alias("keywords"))
            .where(F.col("companies") >= 2))


def site_clusters(spark: SparkSession, folder: str, link_m: float = CLUSTER_LINK_M) -> DataFrame:
    """Each company's locations grouped into chains of sites within ``link_m`` of each other."""
    records = _records(spark, folder).select("keyword", "place_id", "line_no", "hit_rank", "lat", "lon")
    clustered = cluster_points(records, "keyword", "place_id", link_m)
    return clustered.select("keyword", "place_id", "line_no", "hit_rank", "cluster_id", "size")


def company_site_register(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed company row with the located sites of its keyword.

    Companies that normalise to the same keyword each get all of its sites.
    """
    listed = Tables(spark, folder).company_listing.where(F.col("company_name").isNotNull()).select(
        "company_id", "company_name", "country", "sector", "ticker", normalize_keyword("company_name").alias("keyword"))
    sites = _records(spark, folder).select("keyword", "place_id", "resultName", "lat", "lon", "vicinity")
    return listed.join(sites, "keyword", "inner").drop("keyword")


def site_changes(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Sites that companies gained or lost in the last ``days`` days of the response logs.

    Compares the locations from all responses with those from the responses
    fetched up to the cut-off.  A site is a keyword and a coordinate pair.
    """
    t = Tables(spark, folder)
    fetched = t.search_responses.select("fetched_at").unionAll(t.detail_responses.select("fetched_at"))
    cutoff = fetched.agg(F.max("fetched_at") - F.make_dt_interval(F.lit(int(days)))).scalar()
    old = F.col("fetched_at") <= cutoff

    def sites(staged: DataFrame, name: str) -> DataFrame:
        return records_from_staged(staged).select("keyword", "lat", "lon", F.col("place_id").alias(name))

    before = sites(_staged_rows(t.search_responses.where(old), t.detail_responses.where(old), t.denied_types), "_before")
    both = before.join(sites(_staged(spark, folder), "_after"), ["keyword", "lat", "lon"], "full_outer")
    return both.where(F.col("_before").isNull() | F.col("_after").isNull()).select(
        "keyword", "lat", "lon", F.when(F.col("_before").isNull(), "gained").otherwise("lost").alias("change"),
        F.coalesce("_after", "_before").alias("place_id"))
