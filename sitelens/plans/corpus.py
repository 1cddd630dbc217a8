"""The flagship job: locate sampled companies in a place corpus.

For sampled companies of one country and sector, search every company near
each of a state's first cities in the place corpus (keyword and radius
search, first page of hits), then run the location stages of
:mod:`sitelens.plans.locations` against the stored place details.

The request grid (keywords x cities) is never built: places meet cities through
a cell join, and keywords meet the places near the cities through a token join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.operators.search import DEFAULT_PAGE_SIZE, DEFAULT_RADIUS_M, filter_open_now, top_hits_per_request
from sitelens.plans.inputs import company_keywords, search_cities
from sitelens.plans.locations import (LocationOptions, materialize, record_quarantine,
                                      records_from_staged, staged_hits)
from sitelens.sources.responses import ingest_search_responses, latest_details, scan_detail_responses


@dataclass(frozen=True)
class CorpusSearch:
    """Parameters of the corpus search job (defaults as in the demo workload)."""

    country: str = "USA"
    sector: str = "Materials"
    stop_words: int = 0
    companies: int = 20
    seed: int | None = 42
    state: str | None = "New Calder"
    cities: int | None = 20
    radius_m: float = DEFAULT_RADIUS_M
    page_size: int = DEFAULT_PAGE_SIZE
    only_open: bool = False
    threshold: float = 80.0


def corpus_hits(listing: DataFrame, lines: DataFrame, places: DataFrame,
                params: CorpusSearch = CorpusSearch()) -> DataFrame:
    """First page of corpus hits of every (keyword, city) request."""
    # Checkpointed so that the listing is sampled once and the city file parsed once.
    keywords = materialize(company_keywords(listing, params.country, params.sector,
                                            params.stop_words, params.companies, params.seed))
    cities = materialize(search_cities(lines, params.state, params.cities))
    corpus = filter_open_now(places, params.only_open)
    return top_hits_per_request(keywords, cities, corpus, params.radius_m, params.page_size)


def locate_companies(listing: DataFrame, lines: DataFrame, places: DataFrame, details: DataFrame,
                     denied_types: DataFrame, params: CorpusSearch = CorpusSearch()
                     ) -> tuple[DataFrame, DataFrame]:
    """(location records, quarantined hits) of the corpus search.

    ``details`` holds all flattened details rows, several per place.
    """
    hits = materialize(corpus_hits(listing, lines, places, params).select(
        "keyword", "line_no", "hit_rank", "place_id", "name"))
    # Only the places found need their latest details.
    details = latest_details(details.join(hits.select("place_id").distinct(), "place_id", "left_semi"))
    options = LocationOptions(threshold=params.threshold)
    staged = materialize(staged_hits(hits, details, denied_types, options))
    return records_from_staged(staged, options), record_quarantine(staged)


def places_from_answers(responses: DataFrame, details: DataFrame) -> DataFrame:
    """A place corpus from stored search and details answers, with the columns of ``places``.

    A place needs latest details that are OK and have coordinates.  Its name is that of its
    latest hit, as companies are matched on hit names; without a hit it is the details name,
    and a place with neither is left out.  ``prominence`` is how far above rank 21 its hits
    stand on average, NULL without a hit.  The answers don't tell whether a place is open now.
    """
    hits, _ = ingest_search_responses(responses)
    named = hits.groupBy("place_id").agg(
        F.max_by("name", F.struct("fetched_at", "request_id", -F.col("hit_rank"))).alias("hit_name"),
        (F.lit(21.0) - F.avg("hit_rank")).alias("prominence"))
    current = latest_details(scan_detail_responses(details)).where(
        (F.col("status") == "OK") & F.col("lat").isNotNull() & F.col("lng").isNotNull())
    return current.join(named, "place_id", "left").select(
        "place_id", F.coalesce("hit_name", "name").alias("name"), "lat", F.col("lng").alias("lon"), "prominence",
        F.lit(None).cast("boolean").alias("open_now")).where(F.col("name").isNotNull())
