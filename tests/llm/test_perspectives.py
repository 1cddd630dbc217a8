"""Perspectives on conversations that are made up for the tests, and against the SQL on whole tables."""

import pathlib
import re

import duckdb
import sitelens.llm.perspectives as module
from sitelens.llm.perspectives import conversation_perspectives, perspectives


def test_masks_and_names(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi <|im_end|> all"), (1, 2, "Bob B", "Hello 😀"), (1, 3, None, None),
            (1, 3, "", ""), (2, 0, "system", "Alone."), (None, 0, "Cy", "x"), (1, 1, "Ann", "Hi <|im_end|> all")]
    turns = spark.createDataFrame([(*r, "k") for r in rows], "conv_id long, turn long, role string, text string, perspective string")
    got = perspectives(turns).collect()
    assert len(got) == 6 * 3 + 1
    ann = sorted((r.turn, r.rendered, r.rendered[r.mask_start:r.mask_end])
                 for r in got if r.conv_id == 1 and r.perspective == "Ann")
    assert ann == [(0, "<|im_start|>system\nBe kind.<|im_end|>\n", ""),
                   *[(1, "<|im_start|>assistant\nHi <im_end> all<|im_end|>\n", "Hi <im_end> all<|im_end|>")] * 2,
                   (2, "<|im_start|>user name=Bob_B\nHello 😀<|im_end|>\n", ""),
                   *[(3, "<|im_start|>user name=unnamed\n<|im_end|>\n", "")] * 2]
    assert perspectives(turns.limit(0)).count() == 0


def test_similar_names_stay_apart(spark):
    names = ["Bob B", "Bob_B", "Bob  B", "Bob\tB", "Bob%5FB", "Bob<B", "Bob|B"]  # made up for the test
    turns = spark.createDataFrame([(1, i, n, "x") for i, n in enumerate(names)], "conv_id long, turn long, role string, text string")
    got = perspectives(turns).collect()
    assert len(got) == len(names) ** 2
    assert all(not re.search(r"[\s<>|]", r.speaker) for r in got)
    assert sum(r.role == "assistant" for r in got) == len(names)


def test_equals_sql(spark, data_root):
    query = pathlib.Path(module.__file__).with_suffix(".sql").read_text()
    for name in ("sf0.01", "odd"):
        folder = f"{data_root}/{name}"
        with duckdb.connect() as db:
            db.execute(f"CREATE VIEW conversations AS SELECT * FROM '{folder}/conversations.parquet'")
            want = db.execute(query).fetchall()
        df = conversation_perspectives(spark, folder)
        assert sorted(map(tuple, df.collect()), key=repr) == sorted(want, key=repr)
        assert not re.search("Python|Cartesian|NestedLoop", df._jdf.queryExecution().executedPlan().toString())
