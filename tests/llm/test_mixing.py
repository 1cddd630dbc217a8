"""Apportionment step by step, and mixes that meet their targets."""

import random
from collections import Counter

from sitelens.llm.mixing import apportion, document_mix, mix, mixed_documents, targets


def test_apportion_equals_single_steps():
    rng = random.Random(2)
    for _ in range(200):
        claims = [rng.choice([0, 1, 2, 5, rng.random() * 50]) for _ in range(rng.randrange(1, 9))]
        blocks = rng.randrange(60)
        want = [0] * len(claims)
        for _ in range(blocks if sum(claims) else 0):
            i = max(range(len(claims)), key=lambda i: (claims[i] / (2 * want[i] + 1), -i))
            want[i] += 1
        got = apportion(claims, blocks)
        assert sum(got) == sum(want)
        quotients = lambda given: sorted(c / (2 * k + 1) for c, n in zip(claims, given) for k in range(n))
        assert all(abs(a - b) < 1e-9 for a, b in zip(quotients(got), quotients(want)))


def test_targets_pass_the_excess_on():
    assert targets([100, 100, 100], [3, 1, 2], 450) == [200, 250 / 3, 500 / 3]
    assert targets([10, 1000, 0], [3, 1, 2], 1515) == [20, 1495, 0]


def _check(rows, words):
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = targets([sizes[s] for s in names], [(3, 1, 2)[i % 3] for i in range(len(names))], 1.5 * words)
    for name, aim in zip(names, want):
        assert abs(target[name] - aim) < 1e-6 * words + 1e-6
        assert abs(taken[name] - aim) <= 0.01 * aim + 2


def test_documents(spark, data_root):
    for name in ("sf0.01", "odd"):
        docs = spark.read.parquet(f"{data_root}/{name}/documents.parquet")
        words = {r.doc_id: len((r.text or "").encode().split()) for r in docs.collect()}
        rows = mix(docs).collect()
        assert {r.doc_id: r["size"] for r in rows} == words and len(rows) == len(words)
        _check(rows, sum(words.values()))
        digest = sorted(map(tuple, document_mix(spark, f"{data_root}/{name}").collect()))
        assert digest == sorted((r.doc_id, r["size"], r.source_size, r.target, r.taken) for r in rows)


def test_small_sources_meet_their_targets_beside_large_ones(spark):
    docs = spark.range(600).selectExpr(
        "id AS doc_id", "CASE WHEN id < 300 THEN 'large' WHEN id < 400 THEN 'small' END AS source",
        "repeat('w ', IF(id < 300, 40000, 3)) AS text")
    _check(mix(docs).collect(), 300 * 40_000 + 300 * 3)


def test_mixed_rows_hold_the_taken_words(spark):
    rows = [(i, None if i == 5 else " " * (i % 3) + "  ".join(f"w{i}_{k}" for k in range(i % 40)) + "\n",
             (None, "a", "b", "c")[min(i % 9, 3)], i) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    taken = {r.doc_id: (r["size"], r.taken) for r in mix(docs).collect()}
    got = {}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    for r in mixed.collect():
        got.setdefault(r.doc_id, []).append(r.text)
    texts = {r[0]: r[1] for r in rows}
    for i, (size, n) in taken.items():
        parts = sorted(got.get(i, []), key=len, reverse=True)
        assert sum(len(p.split()) for p in parts) == n
        assert all(p == texts[i] for p in parts[:n // size if size else 0])
        assert all(texts[i].lstrip().startswith(p) for p in parts[n // size if size else 0:])
    assert mix(docs.limit(0)).count() == 0 and mixed_documents(docs.limit(0)).count() == 0


def test_rows_with_null_or_repeated_ids_are_taken_for_themselves(spark):
    rows = [(None if i % 3 == 0 else i % 5, " ".join([f"w{i // 2}"] * 20), "a") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = [(r.doc_id, r.text.split()) for r in mixed_documents(docs).collect()]
    assert sum(len(words) for _, words in mixed) == 1.5 * 300 * 20
    taken, there = Counter(), Counter()
    for doc_id, words in mixed:
        taken[doc_id, words[0]] += len(words)
    for doc_id, text, _ in rows:
        there[doc_id, text.split()[0]] += 20
    assert taken.keys() == there.keys() and all(there[k] <= taken[k] <= 2 * there[k] for k in there)
