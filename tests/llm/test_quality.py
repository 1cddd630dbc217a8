"""Quality counts against their definitions, on rows made up for the tests and on whole tables."""

import math
import re

from sitelens.llm.quality import REFERENCES, document_quality, good_documents, quality

WORD = re.compile("[^\x20\x09-\x0d]+")


def _brute(text):
    text = text or ""
    words = WORD.findall(text)
    seen, repeated = {}, set()
    for i in range(len(words) - 4):
        seen.setdefault(tuple(words[i:i + 5]), []).append(i)
    for starts in seen.values():
        if len(starts) > 1:
            repeated.update(i + k for i in starts for k in range(5))
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated), failed)


def _distance(p, q):
    m = [(a + b) / 2 for a, b in zip(p, q)]
    kl = lambda x: sum(a * math.log2(a / c) for a, c in zip(x, m) if a > 0)
    return math.sqrt((kl(p) + kl(q)) / 2)


def _word_distance(text):
    words = WORD.findall(text)
    found = []
    for r in REFERENCES.values():
        p = [words.count(w) / len(words) for w in r.words]
        found.append(_distance([*p, 1 - sum(p)], [*r.words.values(), 1 - sum(r.words.values())]))
    return min(found)


PROSE = ("The end of the road is near a river and the bridge that leads to it. In the town of my youth "
         "people walked to the market and talked of the weather, the harvest and the price of bread. ")
TEXTS = [None, "", " \n ", "one", PROSE, PROSE * 3, "a b c d e f g a b c d e f g a b c d e", "x " * 5, "x " * 6,
         "# $ % && | <> \n\n# $ % && | <> \n# $ % && | <>", "Ünï cödé 𝒳 😀 ж Ж １２   x", "same\r\nsame\r\nsame",
         PROSE.upper().replace(" ", "!! "), " | ".join(f"Item{i} value" for i in range(90)),
         "word%d " * 3 + " ".join(str(i) for i in range(40_000))]


def test_counts_and_verdicts(spark):
    docs = spark.createDataFrame([(i, t, "x", -1) for i, t in enumerate([*TEXTS, PROSE])],
                                 "doc_id long, text string, words string, id int")
    got = {r.doc_id: r for r in quality(docs).collect()}
    for i, text in enumerate([*TEXTS, PROSE]):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == _brute(text)
        assert not (r.kept and r.base_failed)
        if r.n_words:
            assert abs(r.word_distance - _word_distance(text)) < 1e-9
    assert got[4].kept and got[len(TEXTS)].kept
    assert not got[12].kept and not got[13].kept and not got[12].base_failed and not got[13].base_failed
    assert quality(docs.where("doc_id < 0")).count() == 0
    kept = good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted(
        (i, t) for i, t in enumerate([*TEXTS, PROSE]) if got[i].kept)


POLISH = ("Wczesnym rankiem targ nad rzeką powoli się zapełniał, a ludzie z okolicznych wsi przynosili chleb, ser i jabłka. "
          "Stary młynarz opowiadał dzieciom, jak kiedyś zimą most zamarzł i nikt nie mógł przejść na drugi brzeg. "
          "Potem wszyscy wracali do domów, bo nad wzgórzami zbierały się chmury i pachniało deszczem. "
          "Wieczorem w kuchni paliło się światło, babcia gotowała zupę, a my czytaliśmy listy od wuja z dalekiego miasta.")
RUSSIAN = ("Рано утром рынок у реки медленно наполнялся людьми, и крестьяне из соседних деревень приносили хлеб, сыр и яблоки. "
           "Старый мельник рассказывал детям, как однажды зимой мост замёрз и никто не мог перейти на другой берег. "
           "Потом все возвращались домой, потому что над холмами собирались тучи и пахло дождём. Вечером на кухне горел "
           "свет, бабушка варила суп, а мы читали письма от дяди из далёкого города и думали о лете, о море и о дороге.")


def test_prose_in_languages_without_reference(spark):
    rows = [(1, POLISH, "pl"), (2, RUSSIAN, "ru"), (3, PROSE * 2, "en"), (4, PROSE * 2, None),
            (5, POLISH.upper().replace(" ", "!! "), "pl"), (6, " ".join(f"item{i} value" for i in range(90)), "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in quality(docs).collect()}
    assert all(got[i].n_words >= 60 for i in (1, 2, 6)) and got[1].word_distance is None
    assert {i for i, r in got.items() if r.kept} == {1, 2} | {i for i in (3, 4) if not got[i].base_failed}
    assert not got[5].base_failed and not got[6].base_failed
    assert {r.doc_id for r in good_documents(docs).collect()} == {i for i, r in got.items() if r.kept}


def test_documents(spark, data_root):
    for name in ("sf0.01", "odd"):
        folder = f"{data_root}/{name}"
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        rows = document_quality(spark, folder).collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                    r.base_failed) == _brute(texts[r.doc_id])


def test_separates_labelled_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    counts = {(r.quality, r.kept): r["count"] for r in document_quality(spark, folder).where("n_words >= 60")
              .join(labels, "doc_id").groupBy("quality", "kept").count().collect()}
    assert counts[1, True] > 0.95 * (counts[1, True] + counts.get((1, False), 0))
    assert counts[0, False] > 0.7 * (counts[0, False] + counts.get((0, True), 0))


def test_plan_has_no_shuffle_and_no_python(spark, data_root):
    plan = document_quality(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|Pandas|Arrow", plan)
