"""Quality rules: counts of repeats and symbols, and divergence from plain prose.

A document is compared with references of several languages in two ways: how
its characters spread over classes (lower case, upper case, digits, white space,
other marks) and how its words spread over a language's most common words.  The
measure is the Jensen-Shannon distance, from 0 (the same distribution) to 1 (nothing
in common), to the nearest language.  Text in capitals, text strewn with marks, and
lists without function words lie far from every language.  Few characters or
words say little about a distribution, so shorter texts are not judged by it; nor are
the words of a text in a language that has no reference.

Everything is a column expression over one scan of the table: no shuffle, and no
state beyond the row at hand.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.tables import NON_SPACE, WHITE_SPACE, read_text_table


class Reference(NamedTuple):
    """Shares in plain prose: of character classes (see CLASSES), and of common words among all words."""

    characters: tuple[float, ...]
    words: dict[str, float]


CLASSES = ("lower case letters", "upper case letters", "digits", "white space", "others")

#: Rounded shares in prose. Words are spelled as inside a sentence.
REFERENCES = {
    "en": Reference((0.795, 0.015, 0.005, 0.165, 0.02), {
        "the": 0.054, "of": 0.032, "and": 0.021, "to": 0.017, "a": 0.014, "in": 0.012, "is": 0.010, "that": 0.009}),
    "de": Reference((0.805, 0.015, 0.005, 0.155, 0.02), {
        "der": 0.053, "die": 0.032, "und": 0.021, "in": 0.017, "den": 0.013, "von": 0.012, "zu": 0.011, "das": 0.009}),
    "fr": Reference((0.795, 0.015, 0.005, 0.165, 0.02), {
        "de": 0.054, "la": 0.032, "le": 0.021, "et": 0.017, "les": 0.014, "des": 0.012, "en": 0.010, "un": 0.009}),
    "es": Reference((0.800, 0.015, 0.005, 0.160, 0.02), {
        "de": 0.054, "la": 0.031, "que": 0.020, "el": 0.016, "en": 0.013, "y": 0.011, "los": 0.010, "se": 0.009}),
}

#: Latin letters and ASCII white space, the bulk of a text.
LOWER_CASE_AND_SPACE = r"[a-zß-öø-ÿ\x20\x09-\x0D]+"

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: Texts below these lengths are not judged by their distribution.
MIN_CHARACTERS_COMPARED = 200
MIN_WORDS_COMPARED = 60
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.28


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` loops over another array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _characters_of(text: Column, others: str) -> Column:
    """How many characters are left once runs of ``others`` are removed."""
    return F.char_length(F.regexp_replace(text, others, ""))


def repeated_words(words: Column, hashes: Column) -> Column:
    """How many words lie in a window that occurs twice or more; ``hashes`` has one hash per window."""
    numbered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(ordered: Column) -> Column:
        same = lambda x, j: F.coalesce(F.get(ordered, j)["h"] == x["h"], F.lit(False))
        marked = F.transform(ordered, lambda x, j: F.when((j > 0) & same(x, j - 1) | same(x, j + 1), x["i"]))
        return F.sort_array(F.filter(marked, lambda i: i.isNotNull()))

    # Each window adds the words up to the next one, or all of its own.
    covered = lambda at: F.aggregate(
        F.transform(at, lambda i, j: F.least(F.lit(WINDOW), F.coalesce(F.get(at, j + 1) - i, F.lit(WINDOW)))),
        F.lit(0), lambda total, n: total + n)
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes),
                  _bound(_bound(numbered, starts), covered)).otherwise(0)


def distance(counts: Column, total: Column, shares: tuple[float, ...]) -> Column:
    """Jensen-Shannon distance between ``counts`` / ``total`` and ``shares``; null where ``total`` is 0."""
    def part(x: Column, middle: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0)

    terms = F.zip_with(counts, F.array(*[F.lit(float(s)) for s in shares]), lambda n, q: _bound(
        n / total, lambda p: part(p, (p + q) / 2) / 2 + part(q, (p + q) / 2) / 2))
    return F.when(total > 0, F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b))))


def quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
            references: Mapping[str, Reference] = REFERENCES) -> DataFrame:
    """Counts, distances and verdict of every row, under its id.

    A null text counts as an empty one, which fails for want of words.  Repeated
    rows give repeated results.  Where ``lang_col`` names a language without a
    reference, ``word_distance`` is null and does not count; a text whose language is
    null, or a table without that column, is compared with all references.
    """
    text = F.col("text")
    lang = F.col(lang_col) if lang_col in docs.columns else F.lit(None)
    common = sorted({word for r in references.values() for word in r.words})
    split = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        F.coalesce(lang.isin(*references), F.lit(True)).alias("comparable")).select(
        "id", "text", "comparable", F.array_remove(F.split(text, f"{WHITE_SPACE}+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(NON_SPACE)).alias("lines"))
    # Most of a text is removed in one pass; what is left is short and read again for each class.
    counted = split.withColumn("marks", F.regexp_replace(text, LOWER_CASE_AND_SPACE, "")).select(
        "id", "comparable", "words", F.size("words").alias("n_words"),
        F.char_length(F.array_join("words", "")).alias("word_chars"),
        _characters_of(F.col("marks"), "[^#*$%&|<>]+").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.char_length(text).alias("n_chars"),
        _characters_of(F.col("marks"), r"[^\p{Lu}]+").alias("upper"),
        _characters_of(F.col("marks"), r"[^\p{Nd}]+").alias("digits"),
        _characters_of(F.col("marks"), r"[\p{L}\p{M}\p{Nd}]+").alias("others"),
        # The hash of the window that begins at each word; the last few words begin none.
        F.slice(F.transform("words", lambda w, i: F.xxhash64(w, *[F.get("words", i + k) for k in range(1, WINDOW)])),
                F.lit(1), F.greatest(F.lit(0), F.size("words") - WINDOW + 1)).alias("hashes"),
        F.filter("words", lambda w: w.isin(common)).alias("common"))
    counted = counted.select("*", *[(F.size("common") - F.size(F.array_remove("common", w))).cast("double")
                                    .alias(f"word_{i}") for i, w in enumerate(common)])
    spaces = F.col("n_chars") - F.col("word_chars")
    classes = F.array(*[x.cast("double") for x in (
        F.col("n_chars") - F.col("upper") - F.col("digits") - spaces - F.col("others"),
        F.col("upper"), F.col("digits"), spaces, F.col("others"))])

    def word_counts(own: Mapping[str, float]) -> Column:
        found = [F.col(f"word_{common.index(w)}") for w in own]
        return F.array(*found, F.col("n_words") - sum(found[1:], found[0]))

    nearest = lambda columns: F.array_min(F.array(*columns))
    judged = counted.select(
        "id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_chars",
        repeated_words(F.col("words"), F.col("hashes")).alias("n_repeat_words"),
        nearest([distance(classes, F.col("n_chars"), r.characters) for r in references.values()])
        .alias("character_distance"),
        F.when(F.col("comparable"), nearest([
            distance(word_counts(r.words), F.col("n_words"), (*r.words.values(), 1 - sum(r.words.values())))
            for r in references.values()])).alias("word_distance"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    far = ((F.col("n_chars") >= MIN_CHARACTERS_COMPARED) & (F.col("character_distance") > MAX_CHARACTER_DISTANCE)
           | (F.col("n_words") >= MIN_WORDS_COMPARED) & (F.col("word_distance") > MAX_WORD_DISTANCE))
    return judged.select(
        F.col("id").alias(id_col),
        *[F.col(c).cast("long").alias(c)
          for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"), (~failed & ~F.coalesce(far, F.lit(False))).alias("kept"),
        "character_distance", "word_distance")


def good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the rules, as they are."""
    lang = [F.col("lang")] if "lang" in docs.columns else []
    whole = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"), *lang)
    # A filter moves below columns that are computed from the row alone, and would then work out
    # every count again for each word; a row number keeps it above them.
    numbered = quality(whole, "row").withColumn("number", F.monotonically_increasing_id())
    return numbered.where("kept and number >= 0").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality(read_text_table(spark, folder, "documents"))
