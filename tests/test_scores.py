"""The four scorers against their plain definitions."""

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import brute
from conftest import folders
from sitelens.functions import kernels
from sitelens.functions.scores import SCORERS, add_scores
from sitelens.jobs import matching

EXAMPLES = [
    ("ratio", "tide", "diet", 50),
    ("ratio", "abcdexyz", "abcdepqr", 62),
    ("partial", "acme", "acme acme cafe", 100),
    ("partial", "abcde", "abcdx", 80),
    ("token_sort", "steel acme", "acme steel", 100),
    ("token_sort", '"acme steel"', "Acme Steel", 100),
    ("token_set", "acme", "acme acme cafe", 100),
    ("token_set", "acme steel", "acme steel inc", 100),
    ("token_set", '"acme steel"', "Zenith Bakery", 35),
]

# Invented names with punctuation, accents, repeats, empty and NULL values.
ODD_PAIRS = [
    ('"zinc  co"', "Zinc & Co"), ("", "acme"), (None, "acme"), ("acme", None), ("   ", "a"),
    ("Brelmont Aggregates INC", '"brelmont aggregates inc"'), ("Ünïcødé Ltd", "unicode ltd"),
    ("a" * 70, "a" * 65 + "b" * 10), ("inc inc inc", "inc"), ("x_y", "x y"), ("80.5", "80,5"),
]


def _score_rows(spark, pairs, names=SCORERS):
    df = spark.createDataFrame(pairs, "a string, b string")
    return add_scores(df, "a", "b", names).collect()


def test_documented_examples(spark):
    for name, a, b, want in EXAMPLES:
        row = _score_rows(spark, [(a, b)], (name,))[0]
        assert row[name] == want, (name, a, b)


def test_odd_pairs_match_definitions(spark):
    for row in _score_rows(spark, ODD_PAIRS):
        for name in SCORERS:
            assert row[name] == brute.SCORERS[name](row.a, row.b), (name, row.a, row.b)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet="ab cAé_-.", max_size=20),
                          st.text(alphabet="ab cAé_-.", max_size=20)), min_size=1, max_size=30))
def test_random_pairs_match_definitions(spark, pairs):
    for row in _score_rows(spark, pairs):
        for name in SCORERS:
            assert row[name] == brute.SCORERS[name](row.a, row.b), (name, row.a, row.b)


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="abcé ", max_size=90), st.text(alphabet="abcé ", max_size=90))
def test_lcs_kernel_equals_dynamic_program(a, b):
    assert kernels.lcs_series(pd.Series([a]), pd.Series([b]))[0] == brute.lcs(a, b)
    assert kernels.lcs_length(a, b) == brute.lcs(a, b)


@pytest.mark.parametrize("name", ["match_ratio", "match_partial_ratio", "match_token_sort", "match_token_set"])
def test_stored_pairs_match_definitions(spark, data_root, name):
    scorer = {"match_ratio": "ratio", "match_partial_ratio": "partial",
              "match_token_sort": "token_sort", "match_token_set": "token_set"}[name]
    rows = getattr(matching, name)(spark, f"{data_root}/sf0.01").collect()
    assert rows
    bad = [(r.a, r.b, r.score) for r in rows if r.score != brute.SCORERS[scorer](r.a, r.b)]
    assert not bad, bad[:5]


def test_unknown_scorer_fails(spark, data_root):
    with pytest.raises(ValueError):
        matching.fuzzy_name_filter(spark, f"{data_root}/sf0.001", scorer_name="levenshtein")


@pytest.mark.parametrize("folder", folders(("sf0.001", "odd")))
def test_hit_scores_and_threshold_curve(spark, folder):
    hits = {}
    for h in brute.ok_hits([r for r in brute.load(folder, "search_responses")]):
        hits[(h["request_id"], h["hit_rank"])] = h
    scored = {(r.request_id, r.hit_rank): r for r in matching.hit_name_scores(spark, folder).collect()}
    assert set(scored) == set(hits)
    for key, h in hits.items():
        for name in SCORERS:
            assert scored[key][name] == brute.SCORERS[name](h["keyword"], h["name"])
    curve = {(r.scorer, r.threshold): (r.hits, r.keywords)
             for r in matching.match_threshold_curve(spark, folder).collect()}
    assert len(curve) == 404
    for (name, t), (n_hits, n_kw) in curve.items():
        passing = [h for k, h in hits.items() if scored[k][name] > t]
        assert n_hits == len(passing)
        assert n_kw == len({h["keyword"] for h in passing})


def test_scores_above_a_threshold_are_exact(spark, data_root):
    pairs = matching.name_pairs(spark, f"{data_root}/sf0.01")
    for above in (80.0, 55.0):
        pruned = add_scores(add_scores(pairs, "a", "b"), "a", "b", prefix="p_", above=above)
        rows = pruned.select("token_set", "p_token_set").collect()
        assert any(r.token_set > above for r in rows)
        assert all(r.p_token_set == r.token_set if r.token_set > above else r.p_token_set <= r.token_set for r in rows)
        assert any(r.p_token_set < r.token_set for r in rows)  # some pairs were decided without the kernel
