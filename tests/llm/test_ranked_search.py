"""Ranked search equals scoring every document, and the ball tree leaves most rows out."""

import heapq
import math
import re
from collections import Counter

import numpy as np
from sitelens.llm.ball_tree import BallTree, SparseRows
from sitelens.llm.ranked_search import benchmark_matches, ranked_search


def _words(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]


def _plain(docs, items, k=20):
    docs = [(i, Counter(w), len(w)) for i, w in ((i, _words(t)) for i, t in docs)]
    texts, total = sum(n > 0 for *_, n in docs), sum(n for *_, n in docs)
    holding = Counter(w for _, c, _ in docs for w in c)
    rows = []
    for item, text in items:
        weights = [(w, math.floor(1000 * math.log((2 * texts + 2) / (2 * holding[w] + 1)))) for w in _words(text)]
        scores = []
        for i, uses, n in docs:
            m = n and 100 - 25 + 25 * n * texts // total
            score = sum(x * (10**9 * uses[w] // (1000 * uses[w] + 12 * m)) for w, x in weights if w in uses)
            if score > 0:
                scores.append((-score, i is not None, i))
        rows += [(item, r, i, -s) for r, (s, _, i) in enumerate(sorted(scores, key=lambda s: s[:2] + (s[2] or 0,))[:k], 1)]
    return sorted(rows, key=repr)


def test_odd_texts(spark):
    # Texts made up for the test.
    docs = [(i, f"common word {'rare ' * (i % 3)}n{i % 7}") for i in range(300)]
    docs += [(None, "rare rare n1"), (None, "rare rare n1"), (500, None), (501, ""), (502, "-- !"), (503, "Été_été;ÉTÉ 7x"),
             (7, "rare " * 20_000), (7, "n3"), (-5, "common\x7fword\x00n3")]
    items = [(1, "RARE n3 n3"), (1, "été"), (None, "common"), (2, None), (3, ""), (4, "absent"), (5, "7X-rare common word")]
    doc_table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int")
    item_table = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int")
    got = ranked_search(doc_table, item_table).collect()
    assert sorted(map(tuple, got), key=repr) == _plain(docs, items)
    assert ranked_search(doc_table.limit(0), item_table).count() == 0
    assert ranked_search(doc_table, item_table.limit(0)).count() == 0


def test_benchmark_items(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = lambda name, key: [(r[key], r.text) for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]
    got = sorted(map(tuple, benchmark_matches(spark, folder).collect()), key=repr)
    assert got == _plain(rows("documents", "doc_id"), rows("benchmark", "item_id"))


def test_clustered_vectors_are_mostly_left_out():
    rng = np.random.default_rng(2)
    topics = [rng.choice(400, 12, replace=False) for _ in range(40)]
    columns = [np.sort(rng.choice(topics[i % 40], 9, replace=False)) for i in range(4000)]
    rows = SparseRows(np.arange(0, 36001, 9), np.concatenate(columns), rng.integers(300_000, 500_000, 36000))
    tree = BallTree(rows, np.arange(4000), 400)
    scored = 0
    for topic in topics:
        query = np.zeros(400, np.int64)
        query[topic] = rng.integers(1000, 9000, 12)
        best = []
        scored += tree.search(query, best, 20)
        want = heapq.nlargest(20, zip(rows.dot(query, 0, 4000).tolist(), (-np.arange(4000)).tolist()))
        assert sorted(best, reverse=True) == want
    assert scored < 0.1 * 40 * 4000
