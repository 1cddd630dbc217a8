"""Shards are near equal and gapless, and a rebalance moves few slots."""

import random
import zlib
from collections import Counter, defaultdict

from sitelens.llm.sharding import SLOTS, balance, document_shards, load_map, shard_records
from sitelens.sources.store import list_versions


def test_rebalance_moves_only_what_it_must():
    rng = random.Random(1)
    sizes = {s: (rng.randrange(1000, 3000), 1) for s in range(SLOTS)}
    first = balance(sizes, 8)
    again = balance(sizes, 8, current=first)
    grown = balance(sizes, 9, current=again)
    moved = sum(sizes[s][0] for s in range(SLOTS) if grown[s] != again[s])
    assert len([s for s in range(SLOTS) if again[s] != first[s]]) < 0.01 * SLOTS
    assert moved < 1.1 / 9 * sum(size for size, _ in sizes.values())
    for placed, n in ((first, 8), (grown, 9)):
        filled = Counter()
        for slot, shard in placed.items():
            filled[shard] += sizes[slot][0]
        assert len(filled) == n and max(filled.values()) < 1.01 * min(filled.values())


def test_map_versions_and_repeated_rows(spark, tmp_path):
    folder = str(tmp_path / "map")
    docs = spark.createDataFrame([(i % 90 if i else None, i, "x") for i in range(300)], "doc_id long, size long, shard string")
    one = {(r.doc_id, r.size): r.shard for r in shard_records(docs, 3, folder).collect()}
    placed = load_map(spark, folder)
    rows = shard_records(docs, 4, folder).collect()
    assert list_versions(spark, folder) == [1, 2] and load_map(spark, folder) != placed
    assert len(rows) == 300 and {r.shard for r in rows} == {0, 1, 2, 3} and set(one.values()) == {0, 1, 2}
    positions = defaultdict(list)
    for r in rows:
        positions[r.shard].append(r.position)
    assert all(sorted(p) == list(range(len(p))) for p in positions.values())
    assert shard_records(docs.limit(0), 3, str(tmp_path / "none")).count() == 0


def test_documents(spark, data_root):
    for name in ("sf0.01", "odd"):
        folder = f"{data_root}/{name}"
        texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        rows = document_shards(spark, folder).collect()
        assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == sorted(
            (i, len(t) + 8, zlib.crc32(t)) for i, t in texts.items())
        sizes, positions = Counter(), defaultdict(list)
        for r in rows:
            sizes[r.shard] += r.size
            positions[r.shard].append(r.slot)
        assert set(sizes) == set(range(24)) and max(sizes.values()) < 1.05 * min(sizes.values())
        assert all(sorted(p) == list(range(len(p))) for p in positions.values())


def test_clashing_columns_are_kept(spark, tmp_path):
    names = ["doc_id", "size", "offset", "nth", "vslot", "vslot_"]
    docs = spark.createDataFrame([(i, 5, -i, 2 * i, 3 * i, 4 * i) for i in range(50)], [f"{n}" for n in names])
    rows = shard_records(docs, 2, str(tmp_path / "map")).collect()
    assert sorted(tuple(r[n] for n in names) for r in rows) == sorted(map(tuple, docs.collect()))
