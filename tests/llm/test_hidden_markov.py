"""Forward and backward recursions equal sums over all paths; scores beat words drawn one by one."""

import itertools
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sitelens.llm.hidden_markov import document_scores, text_scores
from sitelens.llm.recursions import Model, expected_counts, log_likelihoods


def _random_model(rng, states=3, symbols=4):
    rows = lambda *shape: (lambda a: a / a.sum(-1, keepdims=True))(rng.random(shape))
    return Model(rows(2, states), rows(states, states), rows(states, symbols).T)


def test_recursions_equal_sums_over_all_paths():
    rng = np.random.default_rng(1)
    model = _random_model(rng)
    texts = [rng.integers(0, 4, n) for n in (5, 0, 1, 3, 5, 2)]
    kinds = np.array([0, 1, 1, 0, 1, 0])
    lengths = np.array([len(t) for t in texts])
    flat, starts = np.concatenate(texts).astype(int), np.cumsum(lengths) - lengths
    want = [np.zeros((2, 3)), np.zeros((3, 3)), np.zeros((4, 3))]
    for text, kind in zip(texts, kinds):
        if not len(text):
            continue
        paths = {}
        for path in itertools.product(range(3), repeat=len(text)):
            p = model.start[kind, path[0]] * model.emit[text[0], path[0]]
            for a, b, symbol in zip(path, path[1:], text[1:]):
                p *= model.move[a, b] * model.emit[symbol, b]
            paths[path] = p
        total = sum(paths.values())
        for path, p in paths.items():
            want[0][kind, path[0]] += p / total
            for a, b in zip(path, path[1:]):
                want[1][a, b] += p / total
            for state, symbol in zip(path, text):
                want[2][symbol, state] += p / total
        if kind == 0:
            got = log_likelihoods(model, np.asarray(text), np.array([0]), np.array([len(text)]))
            assert got[0] == pytest.approx(math.log(total))
    for a, b in zip(expected_counts(model, flat, starts, lengths, kinds), want):
        np.testing.assert_allclose(a, b, atol=1e-12)


def _plain(rows):
    """Counts and the score of words drawn one by one, text by text."""
    words = lambda t: [w for w in re.split(r"[\x20\x09-\x0D]+", t or "") if w]
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    held = lambda i: zlib.crc32(str(i).encode() if i is not None else b"") % 10 == 0
    end = object()
    texts = [(i, [*words(lower(t)), end]) for i, t in rows]
    counts = Counter(w for i, t in texts if not held(i) for w in t)
    n, v = sum(counts.values()), len(counts)
    return [(i, held(i), len(t), sum(counts[w] > 0 for w in t), n,
             sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in t)) for i, t in texts]


def _check(got, want):
    key = lambda r: (str(r[0]), *r[1:5], round(r[5], 3))
    got, want = sorted(map(tuple, got), key=key), sorted(want, key=key)
    assert [g[:5] for g in got] == [w[:5] for w in want]
    assert [g[5] for g in got] == pytest.approx([w[5] for w in want], rel=1e-9)
    assert all(math.isfinite(g[6]) for g in got)


def test_odd_texts(spark):
    # Texts made up for the test.
    rows = [(1, None), (2, ""), (3, " \t\n"), (None, "A b c"), (None, "A b c"), (4, "É é e E\x0bx\x1cy"),
            (5, "word " * 30_000), (5, "word"), (6, "other " * 5)]
    rows += [(10 + i, "one two three. " * (i % 4) + f"n{i}") for i in range(40)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, row int")
    held = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    _check(text_scores(docs, held).collect(), _plain(rows))
    assert text_scores(docs.limit(0), held).count() == 0
    assert all(r.n_known == 0 for r in text_scores(docs, F.lit(True)).collect())


def test_held_out_documents_are_more_likely_than_word_by_word(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = document_scores(spark, folder).collect()
    _check(got, _plain([(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]))
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.25 * sum(r.n_tokens for r in held)
    assert sum(r.score > r.base_score for r in held) > 0.95 * len(held)
