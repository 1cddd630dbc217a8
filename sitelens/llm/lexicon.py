"""Integer sequences of words, worked out once for each distinct word of a task.

Tokenizing a text word by word repeats the same work for every occurrence of
a word.  A :class:`Lexicon` keeps each word's result as one slice of a flat
array, and puts the results of a whole Arrow batch together with numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words that a lexicon holds; beyond these it drops the least used half or more, so its memory stays bounded.
MAX_WORDS = 3 << 17
#: Bytes of text that are worked on at a time, or one text if that is longer.
SLICE_BYTES = 4 << 20
#: Words encoded in one call.
JOINED = 100


#: Words in some order, all their integers in a row, and how many each word has.
Entries = tuple[list[str], np.ndarray, np.ndarray]


def entries(words: Sequence[str], results: Sequence[Sequence[int]]) -> Entries:
    """Entries from one sequence of integers per word."""
    flat = [np.asarray(r, np.int32) for r in results]
    return (list(words), np.concatenate([np.zeros(0, np.int32), *flat]),
            np.fromiter(map(len, flat), np.int64, len(flat)))


class Lexicon:
    """``compute`` gives the entries of a list of words."""

    def __init__(self, compute: Callable[[list[str]], Entries]):
        self.compute = compute
        self.rows: dict[str, int] = {}
        self.values = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)
        self.uses = np.zeros(0, np.int64)

    def _make_room(self) -> None:
        """Keep words that were used more than once, and of these the most used up to half of MAX_WORDS."""
        kept = np.flatnonzero(self.uses > 1)
        kept = np.sort(kept[np.argsort(-self.uses[kept], kind="stable")[:MAX_WORDS // 2]])
        words, sizes = list(self.rows), np.diff(self.starts)
        self.values = self.values[np.repeat(np.isin(np.arange(len(sizes)), kept), sizes)]
        self.starts = np.concatenate([[0], np.cumsum(sizes[kept])])
        self.rows = {words[row]: i for i, row in enumerate(kept.tolist())}
        self.uses = self.uses[kept] // 2  # words that fell out of use make room later

    def add(self, words: list[str], values: np.ndarray, sizes: np.ndarray) -> None:
        """Enter words that are not there yet, each of them once."""
        self.rows.update(zip(words, range(len(self.rows), len(self.rows) + len(words))))
        self.values = np.concatenate([self.values, values])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.uses = np.concatenate([self.uses, np.zeros(len(words), np.int64)])

    def _rows_of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.rows.get, words, repeat(-1)), np.int64, len(words))

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The integers of all words in a row, and where each word's begin (with the end of the last)."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # far faster than to_pylist
        if len(self.rows) + len(distinct) > MAX_WORDS:
            self._make_room()
        row = self._rows_of(distinct)
        if len(missing := np.flatnonzero(row < 0)):
            new = [distinct[i] for i in missing]
            self.add(*self.compute(new))
            row[missing] = self._rows_of(new)
        coded_at = coded.indices.to_numpy(zero_copy_only=False)
        self.uses[row] += np.bincount(coded_at, minlength=len(row))
        row = row[coded_at]
        sizes = self.starts[row + 1] - self.starts[row]
        ends = np.cumsum(sizes)
        index = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[row] - ends + sizes, sizes)
        return self.values[index], np.concatenate([[0], ends])


def joined_entries(tokenizer: Tokenizer, words: list[str], plain: Callable[[str], bool], lead: str, between: str,
                   begins: Callable[[np.ndarray], np.ndarray], alone: Callable[[str], str]) -> Entries:
    """Entries with the ids of words, most of them encoded many at a time.

    Words for which ``plain`` holds are joined by ``between`` after ``lead``, and
    ``begins`` tells at which ids a word begins.  Where the number of words does not
    come out, and for all other words, the text ``alone`` of a word is encoded by itself.
    """
    some, rest = [], []
    for word in words:
        (some if plain(word) else rest).append(word)
    groups = [some[i:i + JOINED] for i in range(0, len(some), JOINED)]
    order, values, sizes = [], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for group, whole in zip(groups, tokenizer.encode_batch_fast(
            [lead + between.join(g) for g in groups], add_special_tokens=False)):
        ids = np.array(whole.ids, np.int32)
        at = np.flatnonzero(begins(ids))
        if len(at) == len(group) and at[0] == 0:
            order += group
            values.append(ids)
            sizes.append(np.diff(at, append=len(ids)))
        else:
            rest += group
    for word, whole in zip(rest, tokenizer.encode_batch_fast([alone(w) for w in rest], add_special_tokens=False)):
        order.append(word)
        values.append(np.array(whole.ids, np.int32))
        sizes.append(np.array([len(whole.ids)]))
    return order, np.concatenate(values), np.concatenate(sizes)


def slices(batch: pa.RecordBatch, sizes: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in consecutive parts whose ``sizes`` add up to about ``most``; a null size counts as 0."""
    part = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False), dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()  # workers outlive their tasks


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Words between ASCII white space of all texts in a row, and how many each text has."""
    found = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = found.flatten()
    real = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    return flat.filter(real).dictionary_encode(), np.diff(before[row_bounds(found)])


def row_bounds(column: pa.ListArray) -> np.ndarray:
    """Where each row of a list column begins in its flattened values (with the end of the last)."""
    return np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(column), 0)
                                          .to_numpy(zero_copy_only=False), dtype=np.int64)])


def lists(values: np.ndarray, ends: np.ndarray, kind: pa.DataType = pa.int32()) -> pa.ListArray:
    """A list column from flat integers and the offsets of the rows."""
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))
