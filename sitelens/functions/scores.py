"""The four fuzzy name scores as Spark expressions, 0 to 100.

* ``ratio(a, b)`` = 200 * LCS(a, b) / (len(a) + len(b)), rounded half to even.
* ``partial(a, b)``: the best ratio of the shorter string against each
  same-length window of the longer.
* ``token_sort(a, b)``: ratio of the sorted tokens joined by one space.
* ``token_set(a, b)``: with ``i`` the sorted shared tokens and ``x``/``y`` the
  shared tokens followed by the sorted tokens only on that side, the largest of
  ratio(i, x), ratio(i, y), ratio(x, y).

A NULL or empty input scores 0, as does a side without tokens for the token
scorers.  Tokenising, sorting, set algebra and rounding run as built-in
expressions; only the LCS length runs in an Arrow-batched pandas UDF.  Since
``i`` is a prefix of ``x`` and ``y``, only ratio(x, y) needs the kernel.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType

from sitelens.functions import kernels
from sitelens.functions.text import col_of, tokens

# Ship the kernels by value so Python workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[kernels.__name__])

SCORERS = ("ratio", "partial", "token_sort", "token_set")


@pandas_udf(IntegerType())
def lcs_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return kernels.lcs_series(a, b)


@pandas_udf(IntegerType())
def best_window_lcs_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return kernels.best_window_series(a, b)


# Filters on a score would otherwise move below the step that computes it, and even below the removal of
# repeated pairs, and score every row there once more.
lcs_udf = lcs_udf.asNondeterministic()
best_window_lcs_udf = best_window_lcs_udf.asNondeterministic()


def _empty(c: Column) -> Column:
    return c.isNull() | (F.length(c) == 0)


def _rounded(numerator: Column, denominator: Column) -> Column:
    # Half to even, as bround does, but without a decimal for each value.
    return F.rint(numerator / denominator).cast("int")


def ratio(a: str | Column, b: str | Column) -> Column:
    a, b = col_of(a), col_of(b)
    score = _rounded(F.lit(200.0) * lcs_udf(a, b), F.length(a) + F.length(b))
    return F.when(_empty(a) | _empty(b), F.lit(0)).otherwise(score)


def partial(a: str | Column, b: str | Column) -> Column:
    a, b = col_of(a), col_of(b)
    shorter = F.least(F.length(a), F.length(b))
    score = _rounded(F.lit(100.0) * best_window_lcs_udf(a, b), shorter)
    return F.when(_empty(a) | _empty(b), F.lit(0)).otherwise(score)


def _no_tokens(ta: Column, tb: Column) -> Column:
    return (F.coalesce(F.size(ta), F.lit(0)) == 0) | (F.coalesce(F.size(tb), F.lit(0)) == 0)


def _token_sort_from(ta: Column, tb: Column) -> Column:
    sa = F.array_join(F.array_sort(ta), " ")
    sb = F.array_join(F.array_sort(tb), " ")
    return F.when(_no_tokens(ta, tb), F.lit(0)).otherwise(ratio(sa, sb))


def _token_set_parts(ta: Column, tb: Column) -> list[Column]:
    """Columns _i, _xa, _yb, _nt: shared tokens, tokens only in a / only in b, and 'no tokens'."""
    # The set functions drop repeated tokens themselves.
    return [F.array_join(F.sort_array(F.array_intersect(ta, tb)), " ").alias("_i"),
            F.array_join(F.sort_array(F.array_except(ta, tb)), " ").alias("_xa"),
            F.array_join(F.sort_array(F.array_except(tb, ta)), " ").alias("_yb"),
            _no_tokens(ta, tb).alias("_nt")]


def _may_exceed(only_a: Column, only_b: Column, total: Column, above: float) -> Column:
    """Whether strings of ``total`` letters, of which these parts differ, can have a ratio above ``above``.

    Letters outside the LCS lower the ratio.  They are at least as many as the edits between the
    parts, and those at least the difference of their lengths.  Rounding adds half a point at most.
    """
    allowed = total * F.lit((100.5 - above) / 100) + F.lit(1e-6)
    lengths = F.abs(F.length(only_a) - F.length(only_b))
    return F.when(lengths > allowed, F.lit(False)).otherwise(F.levenshtein(only_a, only_b) <= allowed)


def _token_set_from_parts(i: Column, only_a: Column, only_b: Column, no_tokens: Column,
                          above: float | None = None) -> Column:
    li, la, lb = F.length(i), F.length(only_a), F.length(only_b)
    # x = i + " " + only_a and y = i + " " + only_b, without the space when a part is empty.
    sep = F.when(li > 0, F.lit(1)).otherwise(F.lit(0))
    lx = li + la + F.when(la > 0, sep).otherwise(F.lit(0))
    ly = li + lb + F.when(lb > 0, sep).otherwise(F.lit(0))
    # A common prefix is always part of a longest common subsequence, so
    # LCS(x, y) = len(prefix) + LCS(only_a, only_b); when one side has no own
    # tokens it is a prefix of the other and the LCS is its length.
    both = (la > 0) & (lb > 0)
    needed = both if above is None else both & _may_exceed(only_a, only_b, lx + ly, above)
    tail_lcs = lcs_udf(F.when(needed, only_a), only_b)
    lcs_xy = F.when(both, li + sep + tail_lcs).otherwise(F.least(lx, ly))
    prefix_x = F.when(li == 0, F.lit(0)).otherwise(_rounded(F.lit(200.0) * li, li + lx))
    prefix_y = F.when(li == 0, F.lit(0)).otherwise(_rounded(F.lit(200.0) * li, li + ly))
    best = F.greatest(prefix_x, prefix_y, _rounded(F.lit(200.0) * lcs_xy, lx + ly))
    return F.when(no_tokens, F.lit(0)).otherwise(best)


def token_sort(a: str | Column, b: str | Column) -> Column:
    return _token_sort_from(tokens(a), tokens(b))


def token_set(a: str | Column, b: str | Column) -> Column:
    parts = _token_set_parts(tokens(a), tokens(b))
    return _token_set_from_parts(*[p for p in parts])


def add_scores(df: DataFrame, a: str, b: str, scorers=("token_set",), prefix: str = "",
               above: float | None = None) -> DataFrame:
    """Add one int column per scorer, scoring column ``a`` against ``b``.

    Token arrays and the token-set parts are computed once per row as their
    own columns, so the regular expressions run once, not once per use.
    Where only scores above a threshold matter, ``above`` names it: token-set scores
    above it are exact, and others may come out lower, as most need no kernel call.
    """
    for name in scorers:
        scorer(name)
    staged = df
    if "token_sort" in scorers or "token_set" in scorers:
        staged = staged.select("*", tokens(a).alias("_ta"), tokens(b).alias("_tb"))
    if "token_set" in scorers:
        staged = staged.select("*", *_token_set_parts(F.col("_ta"), F.col("_tb")))
    outputs = []
    for name in scorers:
        if name == "ratio":
            outputs.append(ratio(a, b).alias(prefix + name))
        elif name == "partial":
            outputs.append(partial(a, b).alias(prefix + name))
        elif name == "token_sort":
            outputs.append(_token_sort_from(F.col("_ta"), F.col("_tb")).alias(prefix + name))
        else:
            outputs.append(_token_set_from_parts(F.col("_i"), F.col("_xa"), F.col("_yb"),
                                                 F.col("_nt"), above).alias(prefix + name))
    temporary = [c for c in ("_ta", "_tb", "_i", "_xa", "_yb", "_nt") if c in staged.columns]
    return staged.select(*df.columns, *outputs).drop(*[c for c in temporary if c in df.columns])


def token_list_score(df: DataFrame, a: str, b: str, name: str) -> DataFrame:
    """Add int column ``name``, 'token_set' or 'token_sort', scoring word lists ``a`` against ``b``."""
    if name == "token_sort":
        return df.withColumn(name, _token_sort_from(F.col(a), F.col(b)))
    parts = df.select("*", *_token_set_parts(F.col(a), F.col(b)))
    return parts.withColumn(name, _token_set_from_parts(*map(F.col, ("_i", "_xa", "_yb", "_nt")))).select(
        *df.columns, name)


def scorer(name: str):
    """The score expression builder for a scorer name; unknown names raise."""
    table = {"ratio": ratio, "partial": partial, "token_sort": token_sort, "token_set": token_set}
    if name not in table:
        raise ValueError(f"unknown scorer {name!r}; expected one of {', '.join(SCORERS)}")
    return table[name]


def score_pairs(df: DataFrame, a: str, b: str, scorers=("token_set",),
                prefix: str = "", above: float | None = None) -> DataFrame:
    """Add one int column per scorer to ``df``, scoring columns ``a`` against ``b``.

    Each distinct (a, b) pair is scored once and joined back, so repeated
    keyword and name pairs (re-searched requests, repeated deliveries, chains)
    cost one kernel call.  The join is null-safe; NULL sides score 0.
    ``above`` is as in :func:`add_scores`.
    """
    for name in scorers:
        scorer(name)
    pairs = df.select(F.col(a).alias("_sa"), F.col(b).alias("_sb")).distinct()
    scored = add_scores(pairs, "_sa", "_sb", scorers, prefix, above)
    cond = F.col(a).eqNullSafe(F.col("_sa")) & F.col(b).eqNullSafe(F.col("_sb"))
    return df.join(scored, cond, "inner").drop("_sa", "_sb")
