"""Hidden Markov language model: how likely is a text, learnt from the corpus itself.

A text is a walk through hidden states, each of which prefers some words.

* Baum-Welch training: tasks work out the expected visits of states, moves and
  words in their documents, Spark adds them up, and the sums make the next model.
  The first passes read small shares of the corpus and the last one reads all of it.
* Scoring: the scaled forward recursion gives the exact probability of a whole text.

Every word of the training texts is known to the model.  A word with a share of at
least 1 in ``OWN_SHARE`` of all words has its own preference in each state.  All others
share that of their ending, times the word's share among words with that ending.
Words never seen count as one word of their ending.

Counts of words with a share of at least 1 in ``SHARED_SHARE`` go to every task (there
are at most that many such words); counts of rarer ones are joined.  Words are told
apart by 64-bit hashes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.lexicon import lists, row_bounds, slices, split_words
from sitelens.llm.recursions import Model, expected_counts, log_likelihoods
from sitelens.llm.tables import read_text_table
from sitelens.session import staged

STATES = 16
OWN_SHARE = 1 << 16
SHARED_SHARE = 1 << 20
#: Words without their own preference are grouped by the hash of their last characters.
ENDINGS = 1024
ENDING_LENGTH = 2
#: Shares of the training documents that the passes of the training read.
PASSES = (1 / 16, 1 / 16, 1 / 16, 1 / 4, 1)
#: Training walks texts in parts of so many words.
PART_WORDS = 2048
#: Words that are walked through together.
WALKED_WORDS = 1 << 20
#: Added to every word's count; also what a word never seen counts.
UNSEEN = 0.1
#: Visits that a state's preferences take from the corpus as a whole.
PRIOR_VISITS = 50.0
#: Expected counts are added up as integers, so their sum doesn't depend on the order.
FIXED_POINT = 1 << 20
#: Keys of the rows that hold no symbol: starts of texts, starts of parts, and moves from state 0, 1, ...
START_KEY, MOVE_KEY = -2, -100

SEQUENCE = ("row long, doc_id long, held_out boolean, symbols array<int>, rare array<long>, n_known long, "
            "base double, inside double")


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Words of all texts in a row, and how many each text has.  Only A to Z are lower-cased."""
    return split_words(pc.ascii_lower(texts))


def _hashes(words: pa.Array) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words.to_pylist()], np.uint64).view(np.int64)


def _endings(words: pa.Array) -> np.ndarray:
    ends = pc.utf8_slice_codeunits(words, -ENDING_LENGTH).dictionary_encode()
    group = np.array([zlib.crc32(e.encode()) % ENDINGS for e in ends.dictionary.to_pylist()], np.int32)
    return group[ends.indices.to_numpy()]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from slices(batch, pc.binary_length(batch.column("text")))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _slices(batches):
        words, _ = _words(part.column("text"))
        n = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
        yield pa.RecordBatch.from_arrays([pa.array(_hashes(words.dictionary)), pa.array(_endings(words.dictionary)),
                                          pa.array(n)], ["word", "ending", "n"])


@dataclass(frozen=True)
class Vocabulary:
    """Word counts as tasks need them.  Symbols: words of their own, the end of a text, the endings."""

    hashes: np.ndarray      # of the shared words, ascending
    counts: np.ndarray      # of the shared words
    symbols: np.ndarray     # of the shared words
    endings: np.ndarray     # words in the texts per ending, without those that have a symbol of their own
    distinct: np.ndarray    # the same, each word once
    own: int                # words with a symbol of their own
    own_counts: np.ndarray
    texts: int              # training texts, each with one end
    words: int              # words and ends in the training texts
    known: int              # distinct words and the end

    @property
    def end(self) -> int:
        return self.own

    def shares(self) -> np.ndarray:
        """Share of each symbol in the training texts."""
        n = np.concatenate([self.own_counts, [self.texts], self.endings]) + UNSEEN
        return n / n.sum()


def vocabulary(words: DataFrame, texts: int) -> Vocabulary:
    """From a table of all words (``word``, ``ending``, ``n``) and the number of training texts."""
    total, known = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total, known = total + texts, known + (texts > 0)
    shared = words.where(F.col("n") >= total / SHARED_SHARE).toArrow().sort_by("word")
    hashes, ending, counts = (shared.column(c).to_numpy() for c in ("word", "ending", "n"))
    own = counts >= total / OWN_SHARE
    symbols = np.where(own, np.cumsum(own) - 1, own.sum() + 1 + ending).astype(np.int32)
    rest = words.where(F.col("n") < total / OWN_SHARE).groupBy("ending").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct")).toArrow()
    sums = np.zeros((2, ENDINGS), np.int64)
    sums[:, rest.column("ending").to_numpy()] = [rest.column("n").to_numpy(), rest.column("distinct").to_numpy()]
    return Vocabulary(hashes, counts, symbols, sums[0], sums[1], int(own.sum()), counts[own], texts, total, known)


def _sequences(v: Vocabulary):
    """Texts as symbols, with what doesn't depend on the order of words added up already."""
    by_ending = -np.log10(v.endings + UNSEEN * (v.distinct + 1))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            words, n_words = _words(part.column("text"))
            hashes, ending = _hashes(words.dictionary), _endings(words.dictionary)
            at = np.minimum(np.searchsorted(v.hashes, hashes), max(len(v.hashes) - 1, 0))
            found = v.hashes[at] == hashes if len(v.hashes) else np.zeros(len(hashes), bool)
            symbol = (v.own + 1 + ending).astype(np.int32)
            n = np.zeros(len(hashes))
            if len(v.hashes):
                symbol[found], n[found] = v.symbols[at[found]], v.counts[at[found]]
            count_part = np.where(found, np.log10(n + UNSEEN), 0.0)
            inside = np.where(symbol < v.own, 0.0, count_part + by_ending[ending])
            # Each text's words, then its end.
            ends = np.cumsum(n_words + 1) - 1
            word = words.indices.to_numpy()
            place = np.arange(len(word)) + np.repeat(np.arange(len(n_words)), n_words)

            def spread(values: np.ndarray, at_end) -> np.ndarray:
                out = np.full(len(word) + len(ends), at_end, values.dtype)
                out[place] = values[word]
                return out

            rare = ~found[word]
            rare_per_text = np.diff(np.concatenate([[0], np.cumsum(rare)])[np.concatenate([[0], np.cumsum(n_words)])])
            starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
            total = lambda values, at_end: np.add.reduceat(spread(values, at_end), starts) if len(ends) else starts
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("row", "doc_id", "held_out")),
                 lists(spread(symbol, v.end), np.concatenate([[0], ends + 1])),
                 lists(hashes[word[rare]], np.concatenate([[0], np.cumsum(rare_per_text)]), pa.int64()),
                 pa.array(total(found.astype(np.int64), int(v.texts > 0)), pa.int64()),
                 pa.array(total(count_part, np.log10(v.texts + UNSEEN)), pa.float64()),
                 pa.array(total(inside, 0.0), pa.float64())],
                ["row", "doc_id", "held_out", "symbols", "rare", "n_known", "base", "inside"])

    return encode


def first_model(v: Vocabulary) -> Model:
    """Every state likes other words a little more than the others do; states tend to stay."""
    shares = v.shares()
    liking = np.exp(np.random.default_rng(0).normal(size=(len(shares), STATES)))
    emit = shares[:, None] * liking
    return Model(np.full((2, STATES), 1 / STATES), np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES),
                 emit / emit.sum(0))


def _as(model: Model, kind) -> Model:
    return Model(*(np.ascontiguousarray(a, kind) for a in (model.start, model.move, model.emit)))


def _walks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of batches with their symbols in a row and where each text's begin (with the end of the last)."""
    for batch in batches:
        for part in slices(batch, pc.list_value_length(batch.column("symbols")), WALKED_WORDS):
            yield part, part.column("symbols").flatten().to_numpy(), row_bounds(part.column("symbols"))


def _count_visits(model: Model):
    """Expected visits in all texts of a task, as one row of fixed-point numbers per key."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, moves = np.zeros((2, STATES)), np.zeros((STATES, STATES))
        visits = np.zeros(model.emit.shape)
        for _, symbols, bounds in _walks(batches):
            parts = -(-np.diff(bounds) // PART_WORDS)
            text = np.repeat(np.arange(len(parts)), parts)
            nth = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
            begin = bounds[text] + nth * PART_WORDS
            size = np.minimum(bounds[text + 1] - begin, PART_WORDS)
            for total, more in zip((starts, moves, visits),
                                   expected_counts(model, symbols, begin, size, (nth > 0).astype(int))):
                total += more
        seen = np.flatnonzero(visits.any(1))
        keys = np.concatenate([START_KEY + np.arange(2), MOVE_KEY - np.arange(STATES), seen]).astype(np.int32)
        rows = np.rint(np.concatenate([starts, moves, visits[seen]]) * FIXED_POINT).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys), *(pa.array(rows[:, k]) for k in range(STATES))],
                                         ["key", *(f"s{k}" for k in range(STATES))])

    return count


def train(sequences: DataFrame, v: Vocabulary, passes=PASSES) -> Model:
    """The model after Baum-Welch passes over shares of ``sequences`` (columns doc_id and symbols)."""
    shares, model = v.shares(), first_model(v)
    state_columns = [f"s{k}" for k in range(STATES)]
    schema = ", ".join(["key int", *(f"{c} long" for c in state_columns)])
    for share in passes:
        some = sequences.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).select("symbols")
        # One row per symbol, start and state: at most OWN_SHARE + ENDINGS + STATES + 3.
        sums = (some.mapInArrow(_count_visits(_as(model, np.float32)), schema)
                .groupBy("key").agg(*[F.sum(c).alias(c) for c in state_columns]).toArrow())
        keys = sums.column("key").to_numpy()
        counts = np.stack([sums.column(c).to_numpy() for c in state_columns], 1) / FIXED_POINT
        starts, moves, visits = np.zeros((2, STATES)), np.zeros((STATES, STATES)), np.zeros((len(shares), STATES))
        visits[keys[keys >= 0]] = counts[keys >= 0]
        begun, moved = (keys < 0) & (keys > MOVE_KEY), keys <= MOVE_KEY
        starts[keys[begun] - START_KEY] = counts[begun]
        moves[MOVE_KEY - keys[moved]] = counts[moved]
        per_row = lambda a: a / a.sum(1, keepdims=True)
        model = Model(per_row(starts + 1), per_row(moves + UNSEEN),
                      (visits + PRIOR_VISITS * shares[:, None]) / (visits.sum(0) + PRIOR_VISITS))
    return model


def _forward(model: Model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, symbols, bounds in _walks(batches):
            found = log_likelihoods(model, symbols, bounds[:-1], np.diff(bounds)) / np.log(10)
            rest = ("row", "doc_id", "held_out", "n_known", "base", "inside")
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in rest), pa.array(np.diff(bounds), pa.int64()), pa.array(found)],
                [*rest, "n_tokens", "walk"])

    return score


def text_scores(docs: DataFrame, held_out) -> DataFrame:
    """Log10 probabilities of all texts, by a model of those where ``held_out`` does not hold.

    ``docs`` needs doc_id and text; other columns are ignored.  Columns: doc_id, held_out,
    n_tokens, n_known, train_tokens, base_score (words drawn one by one) and score (the
    hidden Markov model).  A null text is empty: only its end is scored.  There is one
    row per row of ``docs``, whether ids are null or repeat or not.  Without training texts
    all words are unknown and the model keeps its first state.
    """
    # A text's row number is read from the written sequences, so it stays the same.
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", held_out.alias("held_out"), "text")
    training = texts.where(~F.col("held_out"))
    words = staged(training.select("text").mapInArrow(_count_words, "word long, ending int, n long")
                   .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")), "hidden_markov")
    v = vocabulary(words, training.count())
    sequences = staged(texts.mapInArrow(_sequences(v), SEQUENCE), "hidden_markov")
    model = train(sequences.where(~F.col("held_out")), v)
    rare = (sequences.select("row", F.explode("rare").alias("word")).join(words.drop("ending"), "word", "left")
            .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(UNSEEN))).alias("rare_part"),
                                F.count("n").alias("rare_known")))
    schema = ("row long, doc_id long, held_out boolean, n_known long, base double, inside double, n_tokens long, "
              "walk double")
    scored = sequences.drop("rare").mapInArrow(_forward(model), schema).join(rare, "row", "left")
    part = F.coalesce("rare_part", F.lit(0.0))
    all_words = float(np.log10(v.words + UNSEEN * (v.known + 1)))
    return scored.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(v.words).cast("long").alias("train_tokens"),
        (F.col("base") + part - F.col("n_tokens") * F.lit(all_words)).alias("base_score"),
        (F.col("walk") + F.col("inside") + part).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; one id in ten, by its checksum, is held out from training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    return text_scores(read_text_table(spark, folder, "documents"), held_out)
