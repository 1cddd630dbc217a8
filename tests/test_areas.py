"""Search areas and nearest cities against plain loops over all places and all cities."""

import math

import pytest

import brute
from conftest import folders
from sitelens.functions.text import normalize_keyword
from sitelens.jobs import locations, search
from sitelens.operators.areas import search_areas
from sitelens.operators.nearest_centres import nearest_centres


def _areas(keyword, places, page):
    """{(level, row, col): (radius_m, places)} by splitting boxes one at a time."""
    words = set(brute.tokens(keyword))
    found = [(p["lat"], p["lon"]) for p in places if words & set(brute.tokens(p["name"]))
             and p["lat"] is not None and p["lon"] is not None and math.isfinite(p["lat"] + p["lon"])]
    box = lambda level, lat, lon: (level, math.floor(lat * 2 ** (level + 1)), math.floor(lon * 2 ** (level + 1)))
    todo, kept = {box(0, *p) for p in found}, {}
    while todo:
        level, row, col = key = todo.pop()
        side = 0.5 / 2 ** level
        middle = ((row + 0.5) * side, (col + 0.5) * side)
        radius = math.ceil(max(brute.haversine(*middle, (row + i) * side, (col + j) * side)
                               for i in (0, 1) for j in (0, 1)))
        n = sum(brute.haversine(*middle, *p) <= radius for p in found)
        if n > page and radius > 100:
            todo |= {box(level + 1, *p) for p in found if box(level, *p) == key}
        else:
            kept[key] = (radius, n)
    return kept


@pytest.mark.parametrize("folder", folders(("sf0.001", "odd")))
def test_planned_areas(spark, folder):
    places = brute.load(folder, "places")
    got = {}
    for r in search.plan_search_areas(spark, folder, page_size=5).collect():
        assert (r.keyword, r.level, r.box_row, r.box_col) not in got
        got[r.keyword, r.level, r.box_row, r.box_col] = (r.radius_m, r.places)
    keywords = {r.keyword for r in search.search_grid(spark, folder).collect()}
    assert got and got == {(k, *key): v for k in keywords for key, v in _areas(k, places, 5).items()}


def test_dense_and_odd_places(spark):
    """Places made up to lie in one spot, in a row, at the poles and without usable coordinates."""
    spots = ([(40.0, -74.0)] * 30 + [(40.0 + i / 700, -74.0) for i in range(60)] + [(90.0, 180.0), (-90.0, -180.0)]
             + [(None, 1.0), (math.nan, 1.0), (math.inf, 1.0), (0.0, 0.0), (-0.0, -0.0)])
    places = [{"name": "Zanka Steel" if i % 2 else "zanka", "lat": a, "lon": b} for i, (a, b) in enumerate(spots)]
    table = spark.createDataFrame([tuple(p.values()) for p in places], "name string, lat double, lon double")
    keywords = spark.createDataFrame([("Steel",), ("Zanka Steel",), ("Absent",), ("",)], "name string").select(
        normalize_keyword("name").alias("keyword"))
    got = {(r.keyword, r.level, r.box_row, r.box_col): (r.radius_m, r.places)
           for r in search_areas(keywords, table).collect()}
    want = {(k.keyword, *key): v for k in keywords.collect() for key, v in _areas(k.keyword, places, 20).items()}
    assert max(n for _, n in want.values()) > 20 and got == want
    assert search_areas(keywords, table.limit(0)).count() == 0


def test_far_and_missing_centres(spark):
    """Points made up to lie far from every centre, between two equal ones, and nowhere."""
    centres = spark.createDataFrame([(3, 0.0, 1.0), (2, 0.0, -1.0), (5, 0.0, -1.0), (1, None, 0.0)],
                                    "line_no long, lat double, lon double")
    points = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (0.0, 179.5), (0.0, 1.0), (math.nan, 0.0), (None, 0.0)],
                                   "lat double, lon double")
    got = {(r.lat, r.lon): r.centre_no for r in nearest_centres(points, centres).collect()}
    assert got == {(0.0, 0.0): 2, (0.0, 179.5): 3, (0.0, 1.0): 3}
    assert nearest_centres(points, centres.limit(0)).count() == 0
