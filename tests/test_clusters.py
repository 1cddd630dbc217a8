"""Site clusters equal connected components found by union-find."""

import random

import brute
from conftest import folders
from sitelens.jobs import locations
from sitelens.operators.clusters import cluster_points
from sitelens.operators.components import connected_components


def _components(points, link_m):
    parent = {p[0]: p[0] for p in points}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, (a, la, oa) in enumerate(points):
        for b, lb, ob in points[i + 1:]:
            if brute.haversine(la, oa, lb, ob) <= link_m:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for p, _, _ in points:
        groups.setdefault(find(p), []).append(p)
    return {p: (min(g), len(g)) for g in groups.values() for p in g}


def test_chain_of_points(spark):
    # A chain of points 80 m apart links transitively; a far point stays alone.
    step = 80 / 111_195.0
    pts = [(f"s{i}", 40.0 + i * step, -74.0) for i in range(6)] + [("far", 41.0, -74.0)]
    df = spark.createDataFrame([("k", p, la, lo) for p, la, lo in pts],
                               "keyword string, place_id string, lat double, lon double")
    got = {r.place_id: (r.cluster_id, r.size) for r in cluster_points(df, "keyword", "place_id", 100.0).collect()}
    assert got == _components(pts, 100.0)
    assert got["s5"] == ("s0", 6) and got["far"] == ("far", 1)


def test_long_chains_in_any_id_order(spark):
    # 400 links in a row: ids ascending, shuffled, and zigzag from both ends.
    order = list(range(400))
    shuffled = random.Random(3).sample(order, 400)
    zigzag = [x for i in range(200) for x in (i, 399 - i)]
    for chain in (order, shuffled, zigzag):
        links = spark.createDataFrame(list(zip(chain, chain[1:])) + [(1000, 1001), (5, 5)], "a long, b long")
        got = {r.node: r.component for r in connected_components(links).collect()}
        assert got == {**dict.fromkeys(order, 0), 1000: 1000, 1001: 1000}


def test_site_clusters_on_records(spark):
    for folder in folders(("sf0.01", "odd")):
        recs = brute.records(folder)
        want = {}
        by_kw = {}
        for r in recs:
            by_kw.setdefault(r["keyword"], []).append((r["place_id"], r["lat"], r["lon"]))
        for kw, pts in by_kw.items():
            for p, v in _components(pts, 100.0).items():
                want[(kw, p)] = v
        got = {(r.keyword, r.place_id): (r.cluster_id, r.size) for r in locations.site_clusters(spark, folder).collect()}
        assert got == want
