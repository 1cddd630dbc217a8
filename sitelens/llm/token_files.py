"""Token ids in compact files: Re-Pair grammars with random access.

All documents are encoded, an end id is appended to each, and the ids are written
in the order of the document ids.  Every part of the order is cut into blocks, and
each block is one row of a parquet table:

* ``doc_ids`` and ``ends``: the block's documents and where their ids end;
* ``left`` and ``right``: rule i replaces symbol ``vocabulary`` + i by two symbols;
* ``lengths``: how many ids each rule stands for in the end;
* ``symbols``: the block, shortened by the rules;
* ``part`` and ``first``: the part of the order and the block's first id in it.

The grammar comes from replacing frequent pairs of neighbours by new symbols
again and again.  The lengths tell which symbols hold a stretch of ids, so one
document is read without expanding its block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.llm.lexicon import Entries, Lexicon, joined_entries, lists, row_bounds, slices
from sitelens.llm.tables import read_text_table
from sitelens.llm.word_bpe import load_tokenizer, tokenizer_definition
from sitelens.session import fresh_dir

END_ID = 0
BLOCK_IDS = 1 << 20
#: Pairs that occur this often in their block are replaced, until none is left.
LEAST_COUNT = 16
BINS = 1 << 18
MIX = np.int64(0x1E3779B97F4A7C15)

BLOCK_SCHEMA = ("part int, first long, doc_ids array<long>, ends array<int>, left array<int>, right array<int>, "
                "lengths array<int>, symbols array<int>, vocabulary int")


class Grammar(NamedTuple):
    vocabulary: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray


def compress(ids: np.ndarray, vocabulary: int) -> Grammar:
    """The grammar of one block of ids below ``vocabulary``."""
    symbols = ids.astype(np.int32)
    left, right, lengths = (np.zeros(0, np.int32) for _ in range(3))
    while len(symbols) > 1:
        pairs = symbols[:-1].astype(np.int64) << 32 | symbols[1:]
        # A pair is at most as frequent as its bin, so only pairs of full bins are counted one by one.
        bins = (pairs * MIX >> 40) % BINS
        at = np.flatnonzero((np.bincount(bins, minlength=BINS) >= LEAST_COUNT)[bins])
        distinct, which, counts = np.unique(pairs[at], return_inverse=True, return_counts=True)
        frequent = (counts >= LEAST_COUNT)[which]
        at, which = at[frequent], which[frequent]
        if not len(at):
            break
        # Of pairs that overlap in a row, every other one is replaced; that ends the others too.
        opens = np.diff(at, prepend=-2) > 1
        place = np.arange(len(at))
        replaced = (place - np.maximum.accumulate(np.where(opens, place, 0))) % 2 == 0
        at, which = at[replaced], which[replaced]
        used = np.flatnonzero(np.bincount(which, minlength=len(distinct)))
        rule = np.zeros(len(distinct), np.int32)
        rule[used] = np.arange(len(used))
        a, b = (distinct[used] >> 32).astype(np.int32), distinct[used].astype(np.int32)
        size = lambda s: np.where(s < vocabulary, 1, np.append(lengths, 0)[np.maximum(s - vocabulary, -1)])
        first = vocabulary + len(left)
        new = (size(a) + size(b)).astype(np.int32)
        left, right, lengths = np.append(left, a), np.append(right, b), np.append(lengths, new)
        symbols[at] = first + rule[which]
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols = symbols[kept]
    return Grammar(vocabulary, left, right, lengths, symbols)


def expand(grammar: Grammar, start: int = 0, end: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``end`` of the block; only the symbols that hold them are expanded."""
    vocabulary, left, right, lengths, symbols = grammar
    size = np.append(lengths, 1)[np.where(symbols < vocabulary, -1, symbols - vocabulary)]
    ends = np.cumsum(size, dtype=np.int64)
    end = int(ends[-1] if len(ends) else 0) if end is None else end
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, end, "left") + 1
    skipped = start - (int(ends[low - 1]) if low else 0)
    symbols = symbols[low:high]
    while len(at := np.flatnonzero(symbols >= vocabulary)):
        rules = symbols[at] - vocabulary
        symbols = np.insert(symbols, at + 1, right[rules])
        symbols[at + np.arange(len(at))] = left[rules]
    return symbols[skipped:skipped + end - start]


# A text is cut before spaces that lead a word.  Where white space is longer, or a special
# token stands in the text, a cut could change the ids; such texts are encoded as a whole.
CUT_CHANGES_IDS = r" [\s\x1c-\x1f\x{85}\x{a0}]|^ | $|\x00| [^\x21-\x{1fff}]"


def encode_chunks(definition: str, chunks: list[str]) -> Entries:
    """Ids of chunks; they follow a space in their text, but for those marked with a zero character."""
    opens_word = _space_tokens(definition)
    return joined_entries(load_tokenizer(definition), chunks, lambda c: c[:1] != "\0", " ", " ",
                          lambda ids: opens_word[ids], lambda c: c[1:] if c[:1] == "\0" else " " + c)


@lru_cache(maxsize=2)
def _space_tokens(definition: str) -> np.ndarray:
    tokenizer = load_tokenizer(definition)
    return np.array([(tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(tokenizer.get_vocab_size())])


@lru_cache(maxsize=2)
def _lexicon(definition: str) -> Lexicon:
    return Lexicon(lambda chunks: encode_chunks(definition, chunks))


def encode_texts(definition: str, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and where each text's begin (with the end of the last)."""
    special = "|".join(map(re.escape, (t.content for t in load_tokenizer(definition).get_added_tokens_decoder().values())))
    texts = pc.fill_null(texts, "")
    whole = pc.match_substring_regex(texts, f"{CUT_CHANGES_IDS}|{special}" if special else CUT_CHANGES_IDS)
    chunks = pc.split_pattern(pc.binary_join_element_wise("\0", texts, ""), " ")
    order = np.argsort(whole.to_numpy(zero_copy_only=False), kind="stable")
    cut = chunks.filter(pc.invert(whole))
    values, starts = _lexicon(definition).look_up(cut.flatten())
    rest = [e.ids for e in load_tokenizer(definition).encode_batch_fast(
        texts.filter(whole).to_pylist(), add_special_tokens=False)]
    both = pa.concat_arrays([lists(values, starts[row_bounds(cut)]), pa.array(rest, pa.list_(pa.int32()))])
    ids = both.take(pa.array(np.argsort(order)))
    return ids.flatten().to_numpy(), row_bounds(ids)


def write_token_files(docs: DataFrame, definition: str, path: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Write the blocks of all documents to ``path`` in ascending id order, and return the table.

    Null texts count as empty and have the end id alone.  Rows with equal ids stand side by side.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_tokenizer(shared.value).get_vocab_size()
        first, held, doc_ids, ends = 0, [], [], [0]

        def block() -> pa.RecordBatch:
            g = compress(np.concatenate(held), vocabulary)
            row = {"part": 0, "first": first, "doc_ids": doc_ids, "ends": ends[1:], "left": g.left, "right": g.right,
                   "lengths": g.lengths, "symbols": g.symbols, "vocabulary": vocabulary}
            return pa.RecordBatch.from_pylist([row], schema)

        schema = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                            *((n, pa.list_(pa.int32())) for n in ("ends", "left", "right", "lengths", "symbols")),
                            ("vocabulary", pa.int32())])
        for batch in batches:
            for part in slices(batch, pc.binary_length(batch["text"]), BLOCK_IDS * 3):
                values, starts = encode_texts(shared.value, part["text"])
                held.append(np.insert(values, starts[1:], END_ID))
                ends += (ends[-1] + starts[1:] + np.arange(1, len(starts))).tolist()
                doc_ids += part["id"].to_pylist()
                if ends[-1] >= BLOCK_IDS:
                    yield block()
                    first, held, doc_ids, ends = first + ends[-1], [], [], [0]
        if doc_ids:
            yield block()

    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    (ordered.mapInArrow(blocks, BLOCK_SCHEMA).withColumn("part", F.spark_partition_id()).write.parquet(path))
    return spark.read.schema(BLOCK_SCHEMA).parquet(path)


def read_documents(blocks: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every document.

    ``start`` counts the ids of all documents before it; ``ids`` are raw, as
    little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum(F.element_at("ends", -1).cast("long")).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    offsets = {r.part: r.offset for r in parts.collect()}  # as many as the table was written by tasks

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                array = lambda name: batch[name][i].values.to_numpy()
                ids = expand(Grammar(batch["vocabulary"][i].as_py(),
                                     *map(array, ("left", "right", "lengths", "symbols"))))
                bounds = np.append(0, array("ends"))
                raw = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
                    None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                start = offsets[batch["part"][i].as_py()] + batch["first"][i].as_py() + bounds[:-1]
                yield pa.RecordBatch.from_arrays([batch["doc_ids"][i].values, pa.array(start, pa.int64()), raw],
                                                 ["doc_id", "start", "ids"])

    return blocks.mapInArrow(documents, "doc_id long, start long, ids binary")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's ids, as read back from the files."""
    blocks = write_token_files(read_text_table(spark, folder, "documents"), tokenizer_definition("byte_bpe_50k.json"),
                               fresh_dir(spark, "token_files"))
    return read_documents(blocks).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                         F.crc32("ids").alias("ids_crc32"))
