"""Jobs that score search keywords against hit names with the fuzzy scorers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.functions.scores import SCORERS, add_scores, score_pairs, scorer
from sitelens.jobs.responses import usable_hits
from sitelens.sources import responses as R
from sitelens.sources.tables import Tables

DEFAULT_THRESHOLD = 80.0


def name_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (keyword, hit name) pairs of all stored hits with a name."""
    hits = R.scan_search_responses(Tables(spark, folder).search_responses)
    return (hits.where(F.col("name").isNotNull())
            .select(F.col("keyword").alias("a"), F.col("name").alias("b")).distinct())


def _score_pairs_job(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return add_scores(name_pairs(spark, folder), "a", "b", (name,)).withColumnRenamed(name, "score")


def match_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-string LCS ratio of every (keyword, hit name) pair."""
    return _score_pairs_job(spark, folder, "ratio")


def match_partial_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Best same-length-window ratio of every (keyword, hit name) pair."""
    return _score_pairs_job(spark, folder, "partial")


def match_token_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted-token ratio of every (keyword, hit name) pair."""
    return _score_pairs_job(spark, folder, "token_sort")


def match_token_set(spark: SparkSession, folder: str) -> DataFrame:
    """Token-set ratio of every (keyword, hit name) pair."""
    return _score_pairs_job(spark, folder, "token_set")


def fuzzy_name_filter(spark: SparkSession, folder: str, scorer_name: str = "token_set",
                      threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Ingested hits whose name scores strictly above ``threshold``; unknown scorers fail."""
    scorer(scorer_name)
    scored = score_pairs(usable_hits(spark, folder), "keyword", "name", (scorer_name,), above=float(threshold))
    return scored.where(F.col(scorer_name) > F.lit(float(threshold))).select(
        "request_id", "hit_rank", "place_id", "name", F.col(scorer_name).alias("score"))


def hit_name_scores(spark: SparkSession, folder: str) -> DataFrame:
    """All four scores of every ingested hit, and whether it passes the default match."""
    scored = score_pairs(usable_hits(spark, folder), "keyword", "name", SCORERS)
    return scored.select("request_id", "hit_rank", *SCORERS,
                         (F.col("token_set") > F.lit(DEFAULT_THRESHOLD)).alias("passes"))


def match_threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Hits and keywords surviving each scorer at every threshold 0..100.

    Hits are counted per keyword and name, and each such pair is scored once.
    Scores are integers 0..100, so per scorer a histogram of hit scores and of
    each keyword's best score gives every threshold by a running sum: a hit survives threshold t when its score
    exceeds t.
    """
    pairs = usable_hits(spark, folder).groupBy("keyword", "name").agg(F.count(F.lit(1)).alias("n"))
    scored = add_scores(pairs, "keyword", "name", SCORERS)
    per_keyword = scored.select("keyword", "n", F.explode(F.array(*[
        F.struct(F.lit(s).alias("scorer"), F.col(s).alias("score")) for s in SCORERS])).alias("s")
    ).groupBy("s.scorer", "keyword", "s.score").agg(F.sum("n").alias("n"))
    # A keyword has at most 101 scores, so these window groups are small.
    best = F.max("score").over(Window.partitionBy("scorer", "keyword"))
    found = per_keyword.withColumn("_best", best).groupBy("scorer", "score").agg(
        F.sum("n").alias("n_hits"), F.count_if(F.col("score") == F.col("_best")).alias("n_keywords"))
    grid = (spark.range(0, 101).select(F.col("id").cast("int").alias("score"))
            .select(F.explode(F.array(*[F.lit(s) for s in SCORERS])).alias("scorer"), "score"))
    # At most 4 x 101 rows: scores are integers 0..100.
    hist = grid.join(F.broadcast(found), ["scorer", "score"], "left").fillna(0, ["n_hits", "n_keywords"])
    above = Window.partitionBy("scorer").orderBy(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, -1)
    return hist.select(
        "scorer", F.col("score").alias("threshold"),
        F.coalesce(F.sum("n_hits").over(above), F.lit(0)).cast("bigint").alias("hits"),
        F.coalesce(F.sum("n_keywords").over(above), F.lit(0)).cast("bigint").alias("keywords"))


def take_while_matching(spark: SparkSession, folder: str,
                        threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per request, the hits ranked before its first hit that fails the name match.

    A request holds one page of hits, so each window group is small.
    """
    scored = score_pairs(usable_hits(spark, folder), "keyword", "name", ("token_set",), above=float(threshold))
    ok = (F.col("token_set") > F.lit(float(threshold))).cast("int")
    upto = Window.partitionBy("request_id").orderBy("hit_rank").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (scored.withColumn("_all_ok", F.min(ok).over(upto))
            .where(F.col("_all_ok") == 1).select("request_id", "hit_rank", "place_id", "name"))
