"""Token ids and decoded texts equal those of the tokenizer on whole texts."""

import hashlib

import pytest
from sitelens.llm.word_bpe import decode, document_encodings, encode, tokenizer_definition
from tokenizers import Tokenizer


@pytest.fixture(scope="module")
def definition():
    return tokenizer_definition("word_bpe_49k.json")


TEXTS = [None, "", " \n ", "Hello   wörld's it's 12,3\tend.", "a b   c\x85d \x1c e", "é ́x İstanbul ΣΑΣ",
         "x <|endoftext|> y<|startoftext|>z", "\x01 a \x01b c\x01", "😀 漢字かな 한국어 ĀāŁ", "the " * 5000, "w" * 3000,
         " ".join(f"word{i}," for i in range(20_000)), "Hello   wörld's it's 12,3\tend."]


def test_odd_texts(spark, definition):
    tokenizer = Tokenizer.from_str(definition)
    docs = spark.createDataFrame([(i % 12, t, [i], str(i)) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, ids array<int>, decoded string")
    coded = encode(docs, definition)
    assert coded.columns == ["doc_id", "decoded", "ids"]
    want = [(i % 12, tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)]
    assert sorted((r.doc_id, r.ids) for r in coded.collect()) == sorted(want)
    got = sorted((r.doc_id, r.ids, r.decoded) for r in decode(coded, definition).collect())
    assert got == sorted((i, ids, tokenizer.decode(ids, skip_special_tokens=False)) for i, ids in want)
    assert encode(docs.where("doc_id < 0"), definition).count() == 0


def test_documents(spark, data_root, definition):
    tokenizer = Tokenizer.from_str(definition)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for name in ("sf0.001", "odd"):
        folder = f"{data_root}/{name}"
        want = set()
        for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
            ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
            want.add((r.doc_id, len(ids), sha(" ".join(map(str, ids))),
                      sha(tokenizer.decode(ids, skip_special_tokens=False))))
        assert {tuple(r) for r in document_encodings(spark, folder).collect()} == want
