"""Top-k equals a full comparison."""

import math
import random

from pyspark.sql import functions as F
from sitelens.llm.nearest import nearest_embeddings, top_k


def _brute(rows, is_query, k=10):
    sound = {i: [math.floor(1024 * x) for x in v] for i, v in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q in filter(is_query, sound):
        scores = sorted((-sum(a * b for a, b in zip(sound[q], v)), i) for i, v in sound.items() if i != q)[:k]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(want)


def test_odd_vectors(spark):
    rng = random.Random(6)
    rows = [(i, [rng.gauss(0, 1) * (1 + i % 5) for _ in range(8)]) for i in range(3000)]
    rows += [(i, [0.5] * 8) for i in range(3000, 4500)]  # one vector many times
    rows += [(5000, None), (5001, [float("nan")] * 8), (5002, [None, 1.0]), (5003, [float("inf")]), (5100, []),
             (5200, [1.0, 2.0]), (5300, [0.0] * 8)]
    table = spark.createDataFrame([(i, v, 0.5) for i, v in rows], "vec_id long, embedding array<double>, v double")
    got = sorted(map(tuple, top_k(table, F.col("vec_id") % 100 == 0).collect()))
    assert got == _brute(rows, lambda i: i % 100 == 0)
    # Vectors too long for exact products of doubles, among them queries, ties and neighbours one unit apart.
    big = [(7000 + i, [2.0 ** rng.randrange(8, 21) * rng.choice((-1, 1)) + i / 1024 for _ in range(8)]) for i in range(250)]
    big += [(7300, big[0][1]), (7301, big[0][1]), (7302, [0.0] * 7 + [2.0 ** 20])]
    both = table.unionByName(spark.createDataFrame([(i, v, 0.5) for i, v in big], table.schema))
    got = sorted(map(tuple, top_k(both, F.col("vec_id") % 100 == 0).collect()))
    assert got == _brute(rows + big, lambda i: i % 100 == 0)
    few = table.where("vec_id < 4")
    assert sorted(map(tuple, top_k(few, F.col("vec_id") < 2).collect())) == _brute(rows[:4], lambda i: i < 2)
    assert top_k(table.limit(0), F.lit(True)).count() == 0


def test_embeddings(spark, data_root):
    for name in ("sf0.01", "odd"):
        folder = f"{data_root}/{name}"
        rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
        assert sorted(map(tuple, nearest_embeddings(spark, folder).collect())) == _brute(rows, lambda i: i % 100 == 0)
