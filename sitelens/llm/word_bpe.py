"""BPE encoding and decoding over a table of distinct words.

For a tokenizer that drops white space, a text's token ids are its words' ids
in order.  Natural text repeats a few words very often, so:

1. Spark splits all texts into words and counts them;
2. every word with at least one in ``TABLE_SHARE`` of all occurrences is
   encoded once and entered in the word table.  There can be no more than
   ``TABLE_SHARE`` such words, however large the input, and longer words are
   left out, so the table may be sent to all tasks;
3. each task joins the table to its texts' words and puts the ids back in their
   positions.  A word that is not in the table is encoded where it stands, once for
   all its occurrences that the task meets.

No text is shuffled, so a frequent word or a very long text makes no task slower
than its share of the text.  Decoding joins ids to the vocabulary's pieces, which
are as many as the tokenizer has, in the same way.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer

from sitelens.llm.lexicon import Entries, Lexicon, entries, joined_entries, lists, row_bounds, slices
from sitelens.llm.tables import WHITE_SPACE, read_text_table
from sitelens.session import staged

TABLE_SHARE = 1 << 18
MAX_TABLE_WORD_BYTES = 64
#: A word whose id no word without it has.
MARK = "\x01"


#: What a task does with its batches.
Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, without truncation or padding; kept for later tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_words(definition: str, words: list[str]) -> Entries:
    """The ids of words.  In a call for many, each word follows a mark; the mark's id is dropped again."""
    tokenizer = load_tokenizer(definition)
    mark = tokenizer.encode(MARK, add_special_tokens=False).ids
    order, values, sizes = joined_entries(
        tokenizer, words, lambda w: len(mark) == 1 and MARK not in w, f"{MARK} ", f" {MARK} ",
        lambda ids: ids == mark[0], lambda w: f"{MARK} {w}" if len(mark) == 1 else w)
    if len(mark) == 1:
        values = np.delete(values, np.cumsum(sizes) - sizes)
        sizes = sizes - 1
    return order, values, sizes


@lru_cache(maxsize=2)
def _lexicon(definition: str) -> Lexicon:
    return Lexicon(lambda words: encode_words(definition, words))


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): how often each word occurs in all texts."""
    return (docs.select(F.explode(F.split(text_col, f"{WHITE_SPACE}+")).alias("word")).where("word != ''")
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def word_table(docs: DataFrame, definition: str, text_col: str = "text",
               share: int = TABLE_SHARE) -> pa.Table:
    """(word, ids) of the words that make up at least one in ``share`` of all words."""
    counts = staged(word_counts(docs, text_col), "word_counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.where((F.col("n") * share >= total) & (F.octet_length("word") <= MAX_TABLE_WORD_BYTES))
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, ids, sizes = encode_words(shared.value, batch["word"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), lists(ids, np.append(0, np.cumsum(sizes)))], ["word", "ids"])

    return frequent.select("word").mapInArrow(encoded, "word string, ids array<int>").toArrow()


def _encoder(docs: DataFrame, definition: str, text_col: str) -> tuple[Step, StructType]:
    """The step that encodes batches of ``docs``, and the schema of its result."""
    sc = docs.sparkSession.sparkContext
    table = word_table(docs, definition, text_col)
    shared = sc.broadcast((definition, table["word"].to_pylist(), table["ids"].to_pylist()))
    others = [f for f in docs.schema.fields if f.name not in (text_col, "ids")]
    schema = StructType([*others, StructField("ids", ArrayType(IntegerType()))])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, words, ids = shared.value
        lexicon = _lexicon(definition)
        if missing := [i for i, word in enumerate(words) if word not in lexicon.rows]:
            lexicon.add(*entries([words[i] for i in missing], [ids[i] for i in missing]))
        for batch in batches:
            for part in slices(batch, pc.binary_length(batch[text_col])):
                split = pc.ascii_split_whitespace(pc.fill_null(part[text_col], ""))
                values, starts = lexicon.look_up(split.flatten())
                yield pa.RecordBatch.from_arrays(
                    [*(part[f.name] for f in others), lists(values, starts[row_bounds(split)])], schema.names)

    return encoded, schema


def _decoder(spark: SparkSession, before: StructType, definition: str, ids_col: str) -> tuple[Step, StructType]:
    """The step that decodes batches of schema ``before``, and the schema of its result."""
    tokenizer = load_tokenizer(definition)
    if tokenizer.decoder is not None:
        raise ValueError("the tokenizer has a decoder of its own")
    pieces = spark.sparkContext.broadcast(
        [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())])
    others = [f for f in before.fields if f.name != "decoded"]
    schema = StructType([*others, StructField("decoded", StringType())])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(pieces.value, pa.string())
        for batch in batches:
            for part in slices(batch, pc.list_value_length(batch[ids_col])):
                ids = part[ids_col]
                found = pa.ListArray.from_arrays(pa.array(row_bounds(ids), pa.int32()), vocabulary.take(ids.flatten()))
                text = pc.if_else(ids.is_valid(), pc.binary_join(found, " "), None)
                yield pa.RecordBatch.from_arrays([*(part[f.name] for f in others), text], schema.names)

    return decoded, schema


def encode(docs: DataFrame, definition: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids`` in place of the text column; null texts count as empty.

    ``definition`` is the JSON text of a tokenizer that encodes the words of a
    text, separated by white space, one by one.  Repeated rows are encoded
    like any other.
    """
    step, schema = _encoder(docs, definition, text_col)
    return docs.mapInArrow(step, schema)


def decode(encoded: DataFrame, definition: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with the decoded text in a new column ``decoded``.

    For tokenizers without a decoder of their own, whose text is the pieces with
    a space between them.  Null ids give a null text.
    """
    step, schema = _decoder(encoded.sparkSession, encoded.schema, definition, ids_col)
    return encoded.mapInArrow(step, schema)


def round_trip(docs: DataFrame, definition: str, text_col: str = "text") -> DataFrame:
    """``docs`` encoded and decoded again by the same Python workers, with both ``ids`` and ``decoded``."""
    to_ids, schema = _encoder(docs, definition, text_col)
    to_text, schema = _decoder(docs.sparkSession, schema, definition, "ids")
    return docs.mapInArrow(lambda batches: to_text(to_ids(batches)), schema)


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The JSON text of tokenizer file ``name``; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoding_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Token count and SHA-256 of the ids and of the decoded text, for every row of ``docs``."""
    coded = round_trip(docs.select("doc_id", "text"), definition)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return encoding_digests(read_text_table(spark, folder, "documents"), tokenizer_definition("word_bpe_49k.json"))
