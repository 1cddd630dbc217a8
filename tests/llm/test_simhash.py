"""Fingerprints from their definition, and groups by comparing all pairs."""

import random

import xxhash
from sitelens.llm.simhash import (covering_masks, document_groups, drop_near_duplicates, fingerprint_links,
                                  near_duplicate_groups)
from sitelens.operators.components import connected_components

U64 = (1 << 64) - 1


def _fingerprint(text, shingle=3):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    parts = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(values):
    parent = list(range(len(values)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= 2:
                parent[max(find(i), find(j))] = min(find(i), find(j))
    return [find(i) for i in range(len(values))]


def test_every_pair_within_the_distance_meets_in_a_table():
    masks = covering_masks(2)
    assert len(masks) == 7
    for i in range(64):
        for j in range(i):
            assert any(not (m & ((1 << i) | (1 << j))) for m in masks)


def test_links_join_exactly_the_fingerprints_that_are_near(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(150)} | {0, U64, 1, 3, 7, 15, 31}
    for v in list(values)[:60]:  # families of near values, some in chains
        for _ in range(rng.randrange(6)):
            v ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
            values.add(v)
    values = sorted(values)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = fingerprint_links(spark.createDataFrame([(s,) for s in signed], "fp long"))
    assert all(((r.a ^ r.b) & U64).bit_count() <= 2 for r in links.collect())
    got = {r.node: r.component for r in connected_components(links).collect()}
    labels = _components(values)
    groups = {}
    for s, label in zip(signed, labels):
        groups.setdefault(label, []).append(s)
    assert {s: min(g) for g in groups.values() if len(g) > 1 for s in g} == got


def test_odd_rows(spark):
    long_text = " ".join(f"w{i % 977}" for i in range(70_000))
    texts = [None, "", " \n\t ", "one", "ONE", "one two", "Über den Wolken", "über den Wolken",
             "a b c d e f g", "A  B\tC\nd e f g", long_text, long_text + " end", "x y z q", "one"]
    docs = spark.createDataFrame([(10 - i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, fp string, component_id int")
    got = {r.doc_id: (r.fp & U64, r.component_id) for r in near_duplicate_groups(docs).collect()}
    values = [_fingerprint(t) for t in texts]
    labels = _components(values)
    smallest = {label: min(10 - i for i, x in enumerate(labels) if x == label) for label in labels}
    assert got == {10 - i: (v, smallest[label]) for i, (v, label) in enumerate(zip(values, labels))}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(smallest.values())
    assert near_duplicate_groups(docs.where("doc_id > 99")).count() == 0


def test_one_row_of_each_group_is_left(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "e f g h"), (0, "e f g h"), (2, "a b c d"), (None, "a b c d"),
            (None, "i j k l"), (None, "i j k l"), (1, "m n o p"), (None, "q r s t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, drop_near_duplicates(docs).collect()), key=lambda r: r[1]) == [
        (1, "a b c d"), (0, "e f g h"), (None, "i j k l"), (1, "m n o p"), (None, "q r s t")]


def test_documents(spark, data_root):
    for name in ("sf0.001", "odd"):
        folder = f"{data_root}/{name}"
        rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
        values = [_fingerprint(r.text) for r in rows]
        labels = _components(values)
        want = {(r.doc_id, f"{v:016x}", rows[label].doc_id) for r, v, label in zip(rows, values, labels)}
        assert {tuple(r) for r in document_groups(spark, folder).collect()} == want


def test_clashing_columns_are_kept(spark):
    docs = spark.createDataFrame([(1, "a b c d", "x", 1), (2, "a b c d", "y", 2), (3, "e f g h", "z", 3)],
                                 "doc_id long, text string, _row string, _number int")
    assert sorted(map(tuple, drop_near_duplicates(docs).collect())) == [(1, "a b c d", "x", 1), (3, "e f g h", "z", 3)]
