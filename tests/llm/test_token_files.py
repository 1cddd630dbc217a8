"""Grammars expand to what went in, and files hold the tokenizer's ids in order."""

import zlib
from collections import Counter

import numpy as np
from sitelens.llm.token_files import (LEAST_COUNT, compress, document_token_files, expand, read_documents,
                                      write_token_files)
from sitelens.llm.word_bpe import tokenizer_definition
from tokenizers import Tokenizer


def test_grammars_expand_to_their_ids():
    rng = np.random.default_rng(4)
    phrases = [rng.integers(0, 50, 7) for _ in range(20)]
    cases = [np.zeros(0), np.ones(1), np.zeros(5000), rng.integers(0, 9, 20_000), rng.integers(0, 50_000, 3000),
             np.concatenate([phrases[i] for i in rng.integers(0, 20, 9000)])]
    for ids in cases:
        grammar = compress(ids, 50_257)
        assert (expand(grammar) == ids).all() and len(expand(grammar)) == len(ids)
        for start, end in np.sort(rng.integers(0, len(ids) + 1, (30, 2))):
            assert (expand(grammar, start, end) == ids[start:end]).all()
        pairs = Counter(zip(grammar.symbols[:-1].tolist(), grammar.symbols[1:].tolist()))
        assert max(pairs.values(), default=0) < LEAST_COUNT
    assert len(grammar.symbols) < len(ids) / 5


TEXTS = [None, "", " ", "a  b", " lead", "trail ", "a\n b\n\n c \n d", "x <|endoftext|> y", "Hello wörld's 12,3 end.",
         "tab\t x \x1c y", "nul \0 x", "nbsp \xa0x\x85 y", "😀 漢字 한국어", "em  space 　x", "the " * 4000 + "end",
         " ".join(f"word{i}," for i in range(9000)), "Hello wörld's 12,3 end."]


def _check(spark, docs, rows, got):
    tokenizer = Tokenizer.from_str(tokenizer_definition("byte_bpe_50k.json"))
    start, want = 0, []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((doc_id, start, ids))
        start += len(ids)
    assert got == want


def test_odd_texts(spark, tmp_path):
    rows = [(i * 3 - 5, t) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in reversed(rows)], "doc_id long, text string, id string")
    definition = tokenizer_definition("byte_bpe_50k.json")
    blocks = write_token_files(docs, definition, str(tmp_path / "ids"))
    _check(spark, docs, rows, sorted(
        (r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in read_documents(blocks).collect()))
    assert read_documents(write_token_files(docs.limit(0), definition, str(tmp_path / "none"))).count() == 0


def test_documents(spark, data_root):
    tokenizer = Tokenizer.from_str(tokenizer_definition("byte_bpe_50k.json"))
    for name in ("sf0.001", "odd"):
        folder, start, want = f"{data_root}/{name}", 0, []
        for r in spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect():
            ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
            want.append((r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
            start += len(ids)
        assert sorted(map(tuple, document_token_files(spark, folder).collect())) == want
