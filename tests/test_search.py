"""The corpus search against plain loops over all places of every request."""

import pytest

import brute
from conftest import folders
from sitelens.jobs import search


def _ranked(keyword, centre, places, radius_m=50_000):
    """(place_id, name, shared) of the places near a centre that share a word, best first."""
    words = set(brute.tokens(keyword))
    near = [(p, len(words & set(brute.tokens(p["name"])))) for p in places if p["lat"] is not None
            and p["lon"] is not None and brute.haversine(*centre, p["lat"], p["lon"]) <= radius_m]
    best = sorted((h for h in near if h[1]), key=lambda h: (
        -h[1], h[0]["prominence"] is None, -(h[0]["prominence"] or 0), h[0]["place_id"]))
    return [(p["place_id"], p["name"], shared) for p, shared in best]


@pytest.mark.parametrize("folder", folders(("sf0.001", "odd")))
def test_search_jobs(spark, folder):
    places = brute.load(folder, "places")
    want = [(r.keyword, r.line_no, rank, *hit) for r in search.search_grid(spark, folder).collect()
            for rank, hit in enumerate(_ranked(r.keyword, (r.lat, r.lon), places), 1)]
    got = [tuple(r) for r in search.keyword_search(spark, folder).collect()]
    assert want and sorted(got) == sorted(want)
    top = [tuple(r) for r in search.top_hits_per_request(spark, folder, k=3).collect()]
    assert sorted(top) == sorted(w[:5] for w in want if w[2] <= 3)


def test_answers_serve_as_places(spark, data_root, tmp_path):
    """A folder whose places come from stored answers can be searched like any other."""
    folder = f"{data_root}/sf0.001"
    for table in ("company_listing", "city_lines", "detail_responses", "denied_types"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{folder}/{table}.parquet")
    corpus = search.build_place_corpus(spark, folder, f"{tmp_path}/places.parquet")
    known = {r.place_id for r in corpus.collect()}
    top = search.top_hits_per_request(spark, str(tmp_path)).collect()
    assert top and {r.place_id for r in top} <= known
