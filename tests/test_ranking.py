"""Running maxima over groups that are spread over several partitions."""

from sitelens.operators.ranking import greatest_before


def test_greatest_before_equals_a_plain_loop(spark):
    rows = [("hot", i, (i * 37) % 101 if i % 7 else None) for i in range(300)]
    rows += [(None, 2, 5), (None, 1, 9), ("one", 1, 1), ("empty", 1, None), ("empty", 2, None)]
    df = spark.createDataFrame(rows, "k string, i int, v int")
    want, newest = set(), {}
    for k, i, v in sorted(rows, key=lambda r: r[1]):
        want.add((k, i, v, newest.get(k)))
        newest[k] = max((x for x in (newest.get(k), v) if x is not None), default=None)
    got = [tuple(r) for r in greatest_before(df, ["k"], "i", "v", "before", partitions=6).collect()]
    assert len(got) == len(rows) and set(got) == want


def test_greatest_before_of_no_rows(spark):
    assert greatest_before(spark.createDataFrame([], "k string, i int, v int"), ["k"], "i", "v", "b").count() == 0
