"""Physical plans: no pair-everything joins, filters and columns pushed to the scan."""

from sitelens.functions.scores import score_pairs
from sitelens.jobs import companies, locations, search


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_spatial_and_keyword_joins_are_equi_joins(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for df in (search.radius_join(spark, folder), search.top_hits_per_request(spark, folder),
               search.corpus_search_recall(spark, folder), locations.nearest_site_per_city(spark, folder)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan


def test_country_filter_and_columns_reach_the_scan(spark, data_root):
    df = companies.select_country(spark, f"{data_root}/sf0.001").select("company_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,USA)]" in plan
    assert "ReadSchema: struct<company_id:bigint,country:string>" in plan


def test_top_hits_limit_before_shuffle(spark, data_root):
    df = search.top_hits_per_request(spark, f"{data_root}/sf0.001")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_filter_on_a_score_does_not_score_again(spark):
    names = spark.createDataFrame([("zanka steel", "Zanka Steel"), ("zanka", "Mirgar")], "a string, b string")
    plan = _plan(score_pairs(names, "a", "b").where("token_set > 80"))
    assert plan.count("ArrowEvalPython") == 1
