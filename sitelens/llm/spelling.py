"""Spelling variants: words one letter apart, and the common form that a rare one stands for.

Two words are near if one inserted, deleted or replaced letter makes them equal.  They
are found through an index of variable-length grams (pieces of words):

* The gram dictionary holds the pieces that very many words contain, with their counts.
* At each place of a word begins one gram: the shortest piece that is not in the
  dictionary, of at least ``SHORTEST_GRAM`` letters and at most half the word.  It depends
  on its own letters alone, so an edit elsewhere leaves it as it is.
* A word looks for others through its rarest grams.  It takes so many that no single edit
  can affect them all, so every near word contains at least one of them unchanged.  Half a
  word is short enough that two grams never overlap, so there are always enough.
* Grams meet only at the same place of words whose lengths fit; then the words are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.session import staged

LETTERS = r"[A-Za-zÀ-ÿ]"
#: Shorter words have too many neighbours that are words of their own.
SHORTEST_WORD = 7
SHORTEST_GRAM, LONGEST_GRAM = 3, 12
#: A piece is in the dictionary if its share of all pieces is at least 1 in so many; that bounds its size.
DICTIONARY_SHARE = 1 << 17
#: A word stands for a near one that is so many times as frequent.
LEAST_RATIO = 10
#: Closes every word, so that its last letters make longer grams.
END = "$"


def letter_runs(docs: DataFrame, shortest: int = SHORTEST_WORD) -> DataFrame:
    """(doc_id, run) for every run of at least ``shortest`` letters, with only A to Z lower-cased."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", F.explode(runs).alias("run")).withColumn(
        "run", F.translate("run", upper, upper.lower()))


def _longest(length: int) -> int:
    """Letters of the longest gram of words of this length, so that two fit without overlap."""
    return min((length + 1) // 2, LONGEST_GRAM)


def gram_dictionary(words: DataFrame) -> dict[str, int]:
    """The pieces that very many words contain, at most ``DICTIONARY_SHARE``, and how many places have each."""
    closed = F.concat("word", F.lit(END))
    pieces = F.flatten(F.transform(F.sequence(F.lit(SHORTEST_GRAM), F.least(
        F.lit(LONGEST_GRAM), F.floor((F.length("word") + 2) / 2).cast("int"))), lambda size: F.transform(
            F.sequence(F.lit(1), F.length(closed) - size + 1), lambda at: F.substring(closed, at, size))))
    counts = staged(words.select(F.explode(pieces).alias("piece")).groupBy("piece")
                    .agg(F.count(F.lit(1)).alias("places")), "spelling")
    total = counts.agg(F.sum("places")).first()[0] or 0
    frequent = counts.where(F.col("places") >= max(2, total / DICTIONARY_SHARE)).toArrow()
    return dict(zip(frequent.column("piece").to_pylist(), frequent.column("places").to_pylist()))


def grams(word: str, longest: int, frequent: dict[str, int]) -> list[tuple[int, str]]:
    """Places and grams of a word.  No gram begins where too few letters are left."""
    closed = word + END
    found = []
    for at in range(len(closed) - SHORTEST_GRAM + 1):
        size = SHORTEST_GRAM
        while size < longest and closed[at:at + size] in frequent:
            size += 1
        if at + size <= len(closed):
            found.append((at, closed[at:at + size]))
    return found


def rarest_grams(word: str, frequent: dict[str, int]) -> list[tuple[int, str]]:
    """The rarest grams of a word that no single edit can affect all of."""
    covering = [0] * (len(word) + 1)
    taken: list[tuple[int, str]] = []
    ranked = sorted(grams(word, _longest(len(word)), frequent), key=lambda g: (frequent.get(g[1], 0), -len(g[1]), g))
    for at, gram in ranked:
        for i in range(at, at + len(gram)):
            covering[i] += 1
        taken.append((at, gram))
        if len(taken) > max(covering):
            break
    return taken


def _key(*parts) -> int:
    return xxhash.xxh64_intdigest(repr(parts)) - (1 << 63)


def _keys_of(frequent: dict[str, int], search: bool):
    """Rows (key, word, n) under which words look for others, or under which they are found.

    A key names the searching word's length, the found word's length (equal or one
    less), the gram and its place in the found word.
    """
    def searching(word: str) -> set[int]:
        size = len(word)
        return {_key(size, other, at - shift, gram) for at, gram in rarest_grams(word, frequent)
                for other, shift in ((size, 0), (size - 1, 0), (size - 1, 1))}

    def found(word: str) -> set[int]:
        size = len(word)
        return {_key(other, size, at, gram) for other in (size, size + 1)
                for at, gram in grams(word, _longest(other), frequent)}

    keys_of = searching if search else found

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                keys = [sorted(keys_of(word)) for word in part.column("word").to_pylist()]
                at = pa.array([i for i, of_word in enumerate(keys) for _ in of_word], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for of_word in keys for k in of_word], pa.int64()),
                     part.column("word").take(at), part.column("n").take(at)], ["key", "word", "n"])

    return rows


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of near words, in both directions.

    ``words`` holds each word once (``word``, ``n``), of at least ``SHORTEST_WORD`` letters.
    """
    frequent = gram_dictionary(words)
    schema = "key long, word string, n long"
    by_search = staged(words.mapInArrow(_keys_of(frequent, True), schema), "spelling")
    by_found = staged(words.mapInArrow(_keys_of(frequent, False), schema), "spelling").select(
        "key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    # Of two words of one length, the smaller searches.
    ordered = (F.length("word") > F.length("near")) | (F.col("word") < F.col("near"))
    pairs = by_search.join(by_found, "key").where(ordered & (F.levenshtein("word", "near", 1) == 1)).select(
        "word", "n", "near", "near_n").distinct()
    ends = F.array(F.struct("word", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(ends))


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """(word, root) for words with a form, by following forms to the last one.

    Each form is ``LEAST_RATIO`` times as frequent as the word before, so chains are short:
    their length follows from the count ``most`` of the most frequent word.
    """
    pointers = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1.0, math.log(max(most, 1), LEAST_RATIO)))) + 1):
        onward = pointers.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        pointers = staged(pointers.join(onward, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root")), "spelling")
    return pointers


def spelling_forms(occurrences: DataFrame, word: str = "word", least: int = 2) -> DataFrame:
    """Each word that occurs at least ``least`` times, with the form and root it stands for.

    A word's form is its most frequent near word (ties: the first by code point), if that is
    ``LEAST_RATIO`` times as frequent; else null.  Its root is the last word reached by
    following forms, itself if there is none.  Columns: word, form, root, n, n_near, form_n.
    Nulls and words of fewer than ``SHORTEST_WORD`` letters are left out; an empty table gives
    no rows.  Words are compared as they are, so fold their case before.
    """
    words = staged(occurrences.select(F.col(word).alias("word")).where(F.length("word") >= SHORTEST_WORD)
                   .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least), "spelling")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("_best"))
    chosen = -F.col("_best.n") >= LEAST_RATIO * F.col("n")
    known = staged(words.join(best, "word", "left").select(
        "word", F.when(chosen, F.col("_best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, -F.col("_best.n")).alias("form_n")), "spelling")
    most = known.agg(F.max("n")).first()[0] or 0
    roots = _roots(known.where(F.col("form").isNotNull()), most)
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
