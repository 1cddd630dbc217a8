"""Token counts of a unigram tokenizer, without its ids.

The tokens of a text are the pieces of the vocabulary with the highest sum of
scores that make it up.  An Aho-Corasick automaton lists all pieces that end at
each character, and a pass over the characters carries the best score and the
number of tokens on the way to it; no path is kept.

Ties are resolved as the tokenizer does: of equal sums, the one whose last piece
begins first stands.  A character that is no piece scores less than any piece
by ``UNKNOWN_PENALTY``; it counts as its bytes where the vocabulary has pieces
for bytes, else a run of such characters counts as one token.

Pieces do not run over into the next word, so each distinct word is counted once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from sitelens.llm.lexicon import Lexicon, row_bounds, slices
from sitelens.llm.tables import read_text_table

SPACE = "▁"
UNKNOWN_PENALTY = 10.0

Vocabulary = tuple[tuple[str, float], ...]


def read_vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """Pieces and scores of a sentencepiece file; the folder defaults to TOKENIZER_DIR."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return tuple((model.id_to_piece(i), model.get_score(i)) for i in range(len(model)))


class Counter:
    """Counts the tokens of texts whose spaces are written as SPACE."""

    def __init__(self, vocabulary: Vocabulary):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if re.search(f"[^{SPACE}]{SPACE}", piece):
                raise ValueError(f"piece {piece!r} runs over into the next word")
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.bytes = {f"<0x{b:02X}>" for b in range(256)} <= {piece for piece, _ in vocabulary}

    def count(self, text: str) -> int:
        """Tokens of ``text``."""
        best, tokens = [0.0], [0]
        unknown = [False]  # whether the way to here ends in an unknown character

        def step(end: int, found: Sequence[tuple[int, float]]) -> None:
            score, start, known = None, end - 1, False
            for length, value in found:
                if score is None or best[end - length] + value > score:
                    score, start, known = best[end - length] + value, end - length, True
            if (not found or found[-1][0] > 1) and (score is None or best[end - 1] + self.unknown > score):
                score, start, known = best[end - 1] + self.unknown, end - 1, False
            best.append(score)
            unknown.append(not known)
            tokens.append(tokens[start] + (1 if known else len(text[start].encode()) if self.bytes
                                           else not unknown[start]))

        end, found = 1, []
        for last, match in self.automaton.iter(text):  # by last character, the longest first
            while end <= last:
                step(end, found)
                end, found = end + 1, []
            found.append(match)
        while end <= len(text):
            step(end, found)
            end, found = end + 1, []
        return tokens[-1]


#: Where texts with runs of spaces are cut: only the first space of a run goes, so the run stays with the next word.
RUN_START = re.compile(f"(?<=[^ {SPACE}]) ")


@lru_cache(maxsize=2)
def _lexicon(vocabulary: Vocabulary) -> Lexicon:
    counter = Counter(vocabulary)
    count = lambda words: np.array([counter.count(SPACE + w.replace(" ", SPACE)) for w in words], np.int32)
    return Lexicon(lambda words: (words, count(words), np.ones(len(words), np.int64)))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` in place of the text column.

    A non-empty text is read with a space before it.  Null and empty texts have
    no tokens.  Repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    others = [f for f in docs.schema.fields if f.name not in (text_col, "n_tokens")]
    schema = StructType([*others, StructField("n_tokens", LongType())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = _lexicon(shared.value)
        for batch in batches:
            for part in slices(batch, pc.binary_length(batch[text_col])):
                texts = pc.fill_null(part[text_col], "")
                # Pieces of several spaces could span a cut within a run of them.
                runs = pc.match_substring_regex(texts, f"^ |[ {SPACE}] ").to_numpy(zero_copy_only=False)
                n = np.zeros(len(texts), np.int64)
                for some, words in ((~runs, pc.split_pattern(texts.filter(pa.array(~runs)), " ")),
                                    (runs, pa.array(map(RUN_START.split, texts.filter(pa.array(runs)).to_pylist()),
                                                    pa.list_(pa.string())))):
                    counts, _ = lexicon.look_up(words.flatten())
                    n[some] = np.diff(np.append(0, np.cumsum(counts))[row_bounds(words)])
                n[pc.equal(texts, "").to_numpy(zero_copy_only=False)] = 0
                yield pa.RecordBatch.from_arrays([*(part[f.name] for f in others), pa.array(n)], schema.names)

    return docs.select(*(f.name for f in others), text_col).mapInArrow(counted, schema)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document."""
    docs = read_text_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, read_vocabulary("piece_bpe_32k.model"))

