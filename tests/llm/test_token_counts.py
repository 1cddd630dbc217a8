"""Counts equal the number of ids of a unigram tokenizer with the same vocabulary."""

import random

from sitelens.llm.token_counts import RUN_START, Counter, count_tokens, document_token_counts, read_vocabulary
from tokenizers import Tokenizer, models

TEXTS = [None, "", " ", "a", "a  b", " lead", "trail ", "It was\nthe best of times,\t\tit was", "😀 漢字 한국어 ʬʬ", "x<0x0A>y",
         "<unk> </s>", "the " * 3000, "w" * 2000, "a▁b ▁", "a", "  two  spaces   and    more ", "a▁ b ▁ c ▁▁  d", "\0  x"]


def _tokenizer(vocabulary, by_bytes):
    unknown = next(i for i, (piece, _) in enumerate(vocabulary) if piece == "<unk>")
    return Tokenizer(models.Unigram(list(vocabulary), unk_id=unknown, byte_fallback=by_bytes))


def _count(tokenizer, text):
    return len(tokenizer.encode("▁" + text.replace(" ", "▁")).ids) if text else 0


def test_ties_and_unknown_characters():
    rng = random.Random(8)
    for _ in range(60):
        pieces = {"".join(rng.choices("abc", k=rng.randrange(1, 5))) for _ in range(12)}
        vocabulary = (("<unk>", 0.0), *((p, float(-rng.randrange(1, 5))) for p in sorted(pieces)))
        tokenizer, counter = _tokenizer(vocabulary, False), Counter(vocabulary)
        for _ in range(40):
            text = "".join(rng.choices("abcd", k=rng.randrange(1, 20)))
            assert counter.count(text) == len(tokenizer.encode(text).ids), (vocabulary, text)


def test_odd_texts(spark):
    vocabulary = read_vocabulary("piece_bpe_32k.model")
    tokenizer = _tokenizer(vocabulary, True)
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, vocabulary).collect()}
    assert got == {i: _count(tokenizer, t) for i, t in enumerate(TEXTS)}
    assert count_tokens(docs.limit(0), vocabulary).count() == 0


def test_runs_of_spaces_do_not_make_a_text_one_word():
    assert RUN_START.split("One.  Two   three four ") == ["One.", " Two", "  three", "four", ""]


def test_documents(spark, data_root):
    tokenizer = _tokenizer(read_vocabulary("piece_bpe_32k.model"), True)
    for name in ("sf0.001", "odd"):
        folder = f"{data_root}/{name}"
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        got = {r.doc_id: r.n_tokens for r in document_token_counts(spark, folder).collect()}
        assert got == {i: _count(tokenizer, t) for i, t in texts.items()}
