"""Approximate jobs stay within their stated error bounds."""

import math
import re

import brute
from conftest import folders
from sitelens.jobs import companies, responses, search


def test_approx_top_words_bounds(spark, data_root):
    for folder in folders(("sf0.01", "odd")):
        exact = {}
        for row in brute.load(folder, "company_listing"):
            if row["company_name"] is not None:
                for w in row["company_name"].split(" "):
                    exact[w] = exact.get(w, 0) + 1
        total = sum(exact.values())
        rows = companies.approx_top_words(spark, folder, 3).collect()
        assert [r.rank for r in rows] == [1, 2, 3]
        for r in rows:
            assert abs(r.est_count - exact[r.word]) <= 0.001 * total
        c_k = sorted(exact.values(), reverse=True)[2]
        must = {w for w, c in exact.items() if c >= c_k + 0.002 * total}
        assert must <= {r.word for r in rows}


def test_approx_distinct_places(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = {}
    for r in brute.load(folder, "search_responses"):
        for h in r["results"] or []:
            if h is not None and h["place_id"] is not None:
                exact.setdefault(r["keyword"], set()).add(h["place_id"])
    got = {r.keyword: r.est_places for r in responses.approx_distinct_places(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, places in exact.items():
        d = len(places)
        assert abs(got[k] - d) <= (2 if d < 40 else 0.05 * d), k


def test_approx_distance_quantiles(spark, data_root):
    folder = f"{data_root}/sf0.01"
    pairs = {}
    for r in search.radius_join(spark, folder).collect():
        pairs.setdefault(r.line_no, []).append(r.distance_m)
    got = {r.line_no: r for r in search.approx_distance_quantiles(spark, folder).collect()}
    assert set(got) == set(pairs)
    for line, ds in pairs.items():
        ds.sort()
        n = len(ds)
        row = got[line]
        assert row.n == n
        tol = max(1, 0.01 * n)
        for q, value in ((0.5, row.p50_m), (0.9, row.p90_m)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, d in enumerate(ds) if d == value]
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol
