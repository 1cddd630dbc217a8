"""Extraction on pages that the labeller was not trained on, and on pages made up for the tests."""

import html
import re

import pytest
from sitelens.llm.main_text import blocks, main_text, page_texts, train, train_on


@pytest.fixture(scope="module")
def model(spark, data_root):
    return train_on(spark.read.parquet(f"{data_root}/sf0.01/pages.parquet"))


def _article(page):
    inner = re.search("<article>(.*)</article>", page or "", re.S)
    parts = re.split(r"</?(?:p|h1)>", inner[1]) if inner else []
    return "\n".join(filter(None, (" ".join(html.unescape(re.sub("<[^>]*>", " ", p)).split()) for p in parts)))


def test_blocks():
    page = ("<head><title>t</title></head><script>var a='<p>no</p>'</script><p>One&nbsp;<b>t</b>wo <br> &lt;3&#8217;"
            "<p>next<div class='A-b'>in<ul><li>x<li>y</ul></div>tail<!-- gone -->!")
    assert [b.text for b in blocks(page)] == ["One two <3’", "next", "in", "x", "y", "tail!"]
    assert blocks(page)[2].path == {"div", "a", "b"}
    assert blocks(None) == blocks("") == blocks("<p> </p>") == []
    assert len(blocks("<div>a" * 3000)) == 3000


def test_heads_without_end_tag():
    head = "<html><head><meta charset=utf-8><title>t</title><noscript><img src=x>no</noscript><style>p{}</style>\n"
    for body in ("<body><p>One<p>two", "<p>One<p>two", "<br>One<p>two", "One<p>two", "</head><body>One<p>two"):
        page = blocks(head + body)
        assert [b.text for b in page] == ["One", "two"] and not any("head" in b.path for b in page)


def test_held_out_pages(spark, data_root, model):
    pages = spark.read.parquet(f"{data_root}/sf0.1/pages.parquet").where("page_id >= 250")
    rows = pages.select("page_id", "html").collect()
    got = {r.page_id: r.text for r in main_text(pages, model).collect()}
    wrong = [r.page_id for r in rows if got[r.page_id] != _article(r.html)]
    assert len(rows) > 500 and len(wrong) <= 0.002 * len(rows)


def test_pages_without_landmarks(spark, model):
    text = "The harvest of the year was good, and people of the town came to the market to see it."
    page = (f"<body><div class='menu'><a>Home</a> <a>News</a></div><div class='content'><h1>Harvest</h1><p>{text}</p><p>{text}</p>"
            f"<p>{text}</p></div><form><label>Your name</label></form><div class='footer'>All rights reserved</div></body>")
    rows = spark.createDataFrame([(1, page, "x"), (2, None, "y"), (3, "", None)], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in main_text(rows, model).collect()}
    assert got == {1: f"Harvest\n{text}\n{text}\n{text}", 2: "", 3: ""}


def test_tables_in_which_no_page_marks_its_main_text():
    text = "The harvest of the year was good, and people of the town came to the market to see it."
    page = blocks(f"<body><div class='menu'><a>Home</a> <a>News</a></div><div class='content'><h1>Harvest</h1><p>{text}</p>"
                  f"<p>{text}</p></div><form><label>Your name</label></form><div class='footer'>All rights reserved</div>")
    for pages in ([], ["<p>One", "<div>Two"]):
        labels, = train(pages).label([page])
        assert [b.text for b, kept in zip(page, labels) if kept] == ["Harvest", text, text]


def test_whole_tables(spark, data_root):
    for name in ("sf0.001", "odd"):
        folder = f"{data_root}/{name}"
        want = {r.page_id: _article(r.html) for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
        rows = page_texts(spark, folder).collect()
        assert {r.page_id: r.text for r in rows} == want and all(r.n_chars == len(r.text) for r in rows)
