"""Jobs that search the place corpus, including the flagship ``locate_companies``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.text import normalize_keyword, tokens
from sitelens.operators import locations as L
from sitelens.operators import search as S
from sitelens.operators.approx import approx_quantiles_per_key
from sitelens.operators.areas import search_areas
from sitelens.operators.coverage import covering_centres
from sitelens.plans.corpus import CorpusSearch, locate_companies as _locate_companies, places_from_answers
from sitelens.plans.inputs import city_centres, company_keywords, search_cities
from sitelens.plans.locations import materialize
from sitelens.session import fresh_dir
from sitelens.sources import store
from sitelens.sources.cities import scan_cities_delimited
from sitelens.sources.responses import scan_detail_responses
from sitelens.sources.tables import Tables


def _grid_inputs(spark: SparkSession, folder: str, params: CorpusSearch = CorpusSearch()):
    t = Tables(spark, folder)
    keywords = materialize(company_keywords(t.company_listing, params.country, params.sector,
                                            params.stop_words, params.companies, params.seed))
    cities = materialize(search_cities(t.city_lines, params.state, params.cities))
    return keywords, cities


def _valid_centres(spark: SparkSession, folder: str) -> DataFrame:
    return scan_cities_delimited(Tables(spark, folder).city_lines).where("valid").select(
        "line_no", "lat", "lon")


def search_grid(spark: SparkSession, folder: str) -> DataFrame:
    """One request per sampled keyword and selected city."""
    keywords, cities = _grid_inputs(spark, folder)
    return S.search_grid(keywords, cities)


def filter_open_now(spark: SparkSession, folder: str, only_open: bool = False) -> DataFrame:
    """The place corpus, or only its places open now."""
    return S.filter_open_now(Tables(spark, folder).places, only_open)


def radius_join(spark: SparkSession, folder: str, radius_m: float = S.DEFAULT_RADIUS_M) -> DataFrame:
    """Every valid city centre and place within ``radius_m`` metres."""
    return S.radius_join(_valid_centres(spark, folder), Tables(spark, folder).places, radius_m)


def keyword_search(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate of every planned request, fully ranked."""
    keywords, cities = _grid_inputs(spark, folder)
    ranked = S.keyword_search(keywords, cities, Tables(spark, folder).places)
    return ranked.select("keyword", "line_no", "hit_rank", "place_id", "name", "shared")


def top_hits_per_request(spark: SparkSession, folder: str, k: int = S.DEFAULT_PAGE_SIZE) -> DataFrame:
    """The first page of k hits of every planned request."""
    keywords, cities = _grid_inputs(spark, folder)
    top = S.top_hits_per_request(keywords, cities, Tables(spark, folder).places, k=k)
    return top.select("keyword", "line_no", "hit_rank", "place_id", "name")


def locate_companies(spark: SparkSession, folder: str, out: str | None = None,
                     params: CorpusSearch = CorpusSearch()) -> DataFrame:
    """Flagship: sampled companies' open, relevant sites near a state's first cities.

    Writes one JSON object per company to ``out`` (overwritten) and the
    quarantined hits beside it, and returns the written result.
    """
    t = Tables(spark, folder)
    details = scan_detail_responses(t.detail_responses)
    records, quarantine = _locate_companies(t.company_listing, t.city_lines, t.places, details,
                                            t.denied_types, params)
    path = out or fresh_dir(spark, "located")
    store.write_table(quarantine, f"{path}_quarantine")
    keywords = records.select("keyword").distinct()
    nested = L.filter_nonempty_companies(L.nest_locations(keywords, records))
    store.sink_locations_jsonl(nested, path)
    return store.read_locations_jsonl(spark, path)


def build_place_corpus(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the places known from stored answers to ``out`` (overwritten) and return that table.

    The search jobs read it in place of a given corpus when it is written as the
    ``places`` table of their folder, so further companies need no new requests.
    """
    t = Tables(spark, folder)
    return store.write_table(places_from_answers(t.search_responses, t.detail_responses),
                             out or fresh_dir(spark, "place_corpus"))


def latest_ok_responses(responses: DataFrame, radius_m: int = 50_000, open_now: bool = False,
                        statuses=("OK",)) -> DataFrame:
    return L.latest_response_per_request(responses, radius_m, open_now, statuses)


def pending_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Planned requests without a usable answer, with the status of their latest attempt."""
    grid = search_grid(spark, folder).select("keyword", "line_no")
    responses = Tables(spark, folder).search_responses
    done = L.latest_response_per_request(responses, 50_000, False, ("OK", "ZERO_RESULTS"))
    last = L.latest_response_per_request(responses, 50_000, False, None).select(
        "keyword", "line_no", F.col("status").alias("last_status"))
    todo = grid.join(done.select("keyword", "line_no"), ["keyword", "line_no"], "left_anti")
    return todo.join(last, ["keyword", "line_no"], "left").select("keyword", "line_no", "last_status")


def corpus_search_recall(spark: SparkSession, folder: str, k: int = S.DEFAULT_PAGE_SIZE,
                         radius_m: float = S.DEFAULT_RADIUS_M) -> DataFrame:
    """Per keyword, the share of stored service hits that the corpus search also returns.

    Stored answers: the latest OK answer per (keyword, city) at valid city
    lines.  Corpus answers: the first page of the corpus search for the same
    keyword and centre.  Requests meet the places near their city on
    (line_no, token), so each request only sees places near its own centre
    that share a token with it.
    """
    t = Tables(spark, folder)
    answers = latest_ok_responses(t.search_responses, int(radius_m)).select(
        "keyword", "line_no", "results")
    centres = _valid_centres(spark, folder)
    answers = answers.join(centres.select("line_no"), "line_no", "left_semi")
    stored = (answers.select("keyword", "line_no", F.explode("results").alias("h"))
              .select("keyword", "line_no", F.col("h.place_id").alias("place_id"))
              .where(F.col("place_id").isNotNull()).distinct())
    requests = answers.select("keyword", "line_no")
    top = S.top_hits_for_requests(requests, centres, t.places, radius_m, k).select(
        "keyword", "line_no", "place_id", F.lit(1).alias("_found"))
    scored = stored.join(top, ["keyword", "line_no", "place_id"], "left")
    per_kw = scored.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("stored"), F.count("_found").alias("found"))
    kws = answers.select("keyword").distinct()
    out = kws.join(per_kw, "keyword", "left")
    st = F.coalesce(F.col("stored"), F.lit(0)).cast("bigint")
    fd = F.coalesce(F.col("found"), F.lit(0)).cast("bigint")
    return out.select("keyword", st.alias("stored"), fd.alias("found"),
                      F.when(st > 0, fd / st).cast("double").alias("recall"))


def approx_distance_quantiles(spark: SparkSession, folder: str,
                              radius_m: float = S.DEFAULT_RADIUS_M) -> DataFrame:
    """Per valid centre: places within the radius, and approximate median and 90th percentile."""
    # With neighbouring places in one task, few tasks count the places of a centre.
    places = Tables(spark, folder).places.select("lat", "lon").repartitionByRange(F.floor("lat"), "lon")
    centres = _valid_centres(spark, folder).select("line_no", F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"))

    def distances(lines: DataFrame) -> DataFrame:
        return S.within_radius(places, centres.join(lines, "line_no"), radius_m)

    lines = centres.select("line_no").distinct()
    q = approx_quantiles_per_key(distances, lines, "distance_m", radius_m, (0.5, 0.9))
    return q.select("line_no", "n", F.col("q_0").alias("p50_m"), F.col("q_1").alias("p90_m"))


def keyword_token_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How many corpus places and how many keywords have each keyword token.

    A token that many places share makes the corpus search of its keywords expensive.
    """
    t = Tables(spark, folder)
    keywords = t.company_listing.select(normalize_keyword("company_name").alias("keyword")).distinct()
    per_token = lambda df, name, column: (
        df.select(F.explode(F.array_distinct(tokens(name))).alias("token"))
        .groupBy("token").agg(F.count(F.lit(1)).alias(column)))
    return (per_token(keywords, "keyword", "keywords").join(per_token(t.places, "name", "places"), "token", "left")
            .select("token", F.coalesce("places", F.lit(0).cast("long")).alias("places"), "keywords"))


def plan_search_cities(spark: SparkSession, folder: str, n: int = 20,
                       radius_m: float = S.DEFAULT_RADIUS_M) -> DataFrame:
    """The cities to search first so that few requests reach many places of the corpus."""
    t = Tables(spark, folder)
    centres, _ = city_centres(t.city_lines)
    picks = covering_centres(centres, t.places, n, radius_m)
    return picks.join(centres.select("line_no", "city"), "line_no", "inner").select(
        "step", "line_no", "city", "new_places", "covered")


def plan_search_areas(spark: SparkSession, folder: str, page_size: int = S.DEFAULT_PAGE_SIZE) -> DataFrame:
    """Circles to search for each sampled keyword so that every place it can find is in an answer.

    Circles shrink where places are dense, so that none finds more than a page of
    hits, unless it is already as small as a city block.
    """
    t = Tables(spark, folder)
    params = CorpusSearch()
    keywords = materialize(company_keywords(t.company_listing, params.country, params.sector,
                                            params.stop_words, params.companies, params.seed))
    return search_areas(keywords, t.places, page_size)
