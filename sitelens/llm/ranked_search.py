"""Ranked search: the documents whose words match a query text best.

A document's score adds up, over the words of the query, the word's weight (rare words
weigh more) times how much the document uses it (more often counts for more, but ever
less so, and long documents need more).  That is an inner product of sparse integer
vectors, and each task finds its best ones with ball trees (:mod:`sitelens.llm.ball_tree`).

Queries are taken in blocks of bounded size.  Documents keep only the words that a
block's queries have, so their vectors are short, whatever the vocabulary.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.ball_tree import BallTree, SparseRows
from sitelens.llm.lexicon import lists, row_bounds, slices, split_words
from sitelens.llm.tables import read_text_table
from sitelens.operators.ranking import top_k_per_group
from sitelens.session import staged

#: Query words that a block holds on average; blocks are made by hash.
BLOCK_WORDS = 1 << 18
#: Documents that share a ball tree.
TREE_ROWS = 8192
#: Stands for a missing id within a task; it comes before all ids.
NO_ID = -(1 << 63) + 1

#: ASCII characters other than letters and digits separate words; only A to Z are lower-cased.
FOLDED = np.array([ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)] + list(range(128, 256)),
                  np.uint8)


def folded(texts: pa.Array) -> pa.Array:
    """Texts with a space for each separator and without capitals from A to Z; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or bounds[-1] == bounds[0]:
        return texts
    changed = FOLDED[np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]]]
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(bounds - bounds[0]), pa.py_buffer(changed))


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(query, word) for every word of every query text, with repeats."""
    for batch in batches:
        words, n = split_words(folded(batch.column("text")))
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column("query").to_numpy(), n)),
                                          words.dictionary_decode()], ["query", "word"])


def _word_uses(columns: dict[str, int]):
    """Each document's number of words, and how often it has each of the given words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, pc.binary_length(batch.column("text"))):
                words, n = split_words(folded(part.column("text")))
                column = np.array([columns.get(w, -1) for w in words.dictionary.to_pylist()], np.int64)
                column = column[words.indices.to_numpy()]
                row = np.repeat(np.arange(len(n)), n)[column >= 0]
                # A key for each document and word, in the order of both.
                pairs, uses = np.unique(row * len(columns) + column[column >= 0], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(len(n) + 1) * max(len(columns), 1))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n, pa.int64()), lists(pairs % max(len(columns), 1), ends),
                     lists(uses, ends)], ["doc_id", "n", "words", "uses"])

    return count


@dataclass(frozen=True)
class Queries:
    """Dense word weights of a block's queries are put together one at a time from these rows."""

    ids: np.ndarray
    rows: SparseRows
    width: int

    def vectors(self) -> Iterator[tuple[int, np.ndarray]]:
        for i, query in enumerate(self.ids.tolist()):
            vector = np.zeros(self.width, np.int64)
            part = slice(self.rows.bounds[i], self.rows.bounds[i + 1])
            vector[self.rows.columns[part]] = self.rows.values[part]
            yield query, vector


def _best_documents(queries: Queries, texts: int, words: int, k: int):
    """The k best documents of a task for each query."""
    def usage(n: np.ndarray, uses: np.ndarray) -> np.ndarray:
        longness = 100 - 25 + (25 * n * texts) // max(words, 1)
        return (1_000_000_000 * uses) // (1000 * uses + 12 * longness)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {query: [] for query in queries.ids.tolist()}
        for batch in batches:
            for start in range(0, batch.num_rows, TREE_ROWS):
                part = batch.slice(start, TREE_ROWS)
                bounds = row_bounds(part.column("words"))
                uses = part.column("uses").flatten().to_numpy().astype(np.int64)
                per_use = np.repeat(part.column("n").to_numpy(), np.diff(bounds))
                ids = pc.fill_null(part.column("doc_id"), NO_ID).to_numpy()
                tree = BallTree(SparseRows(bounds, part.column("words").flatten().to_numpy(), usage(per_use, uses)),
                                ids, queries.width)
                for query, vector in queries.vectors():
                    tree.search(vector, best[query], k)
        found = [(query, -id, score) for query, heap in best.items() for score, id in heapq.nlargest(k, heap)]
        columns = [pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 3
        columns[1] = pc.if_else(pc.equal(columns[1], NO_ID), pa.scalar(None, pa.int64()), columns[1])
        yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    return search


def _search_block(docs: DataFrame, words: DataFrame, k: int) -> DataFrame:
    """(query, doc_id, score): the best documents of every task for each query of a block.

    ``words`` has one row per query and distinct word (``query``, ``word``, ``times``), about ``BLOCK_WORDS``.
    """
    block = words.toArrow().combine_chunks()
    coded = pc.dictionary_encode(block.column("word")).combine_chunks()
    columns = {word: i for i, word in enumerate(coded.dictionary.to_pylist())}
    uses = staged(docs.select("doc_id", "text").mapInArrow(
        _word_uses(columns), "doc_id long, n long, words array<int>, uses array<int>"), "ranked_search")
    texts, total = uses.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(columns), np.int64)
    for row in uses.select(F.explode("words").alias("word")).groupBy("word").count().collect():  # one per query word
        holding[row["word"]] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    column = coded.indices.to_numpy()
    order = np.lexsort([column, block.column("query").to_numpy()])
    query, column = block.column("query").to_numpy()[order], column[order]
    ids, first = np.unique(query, return_index=True)
    rows = SparseRows(np.append(first, len(query)), column, weight[column] * block.column("times").to_numpy()[order])
    return uses.where(F.size("words") > 0).mapInArrow(
        _best_documents(Queries(ids, rows, len(columns)), texts, total, k), "query long, doc_id long, score long")


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): each query's k best documents with a score above 0.

    ``docs`` needs doc_id and text, ``queries`` item_id and text; other columns are ignored.
    Equal scores rank by doc_id, null first.  Null and empty texts match nothing.  Every row
    of ``queries`` is a query of its own and every row of ``docs`` a document, even if ids repeat.
    """
    asked = staged(queries.select(F.monotonically_increasing_id().alias("query"), "item_id", "text"), "ranked_search")
    words = staged(asked.select("query", "text").mapInArrow(_word_rows, "query long, word string")
                   .groupBy("query", "word").agg(F.count(F.lit(1)).alias("times")), "ranked_search")
    blocks = max(1, -(-words.count() // BLOCK_WORDS))
    in_block = F.pmod(F.xxhash64("query"), F.lit(blocks))
    found = reduce(DataFrame.unionByName, [_search_block(docs, words.where(in_block == b), k) for b in range(blocks)])
    top = top_k_per_group(found, ["query"], [F.desc("score"), F.asc("doc_id")], k, "rank")
    return top.join(asked.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best, which may have its text in them."""
    return ranked_search(read_text_table(spark, folder, "documents"), read_text_table(spark, folder, "benchmark"))
