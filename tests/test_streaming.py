"""Streams fed in several files, stopped and resumed, end equal to the batch jobs."""

import os

import pyarrow.parquet as pq

from oracle_compare import normalize
from sitelens.jobs import locations, responses
from sitelens.streaming import pipelines as P


def _split(src_table: str, dest: str, parts: int, start: int = 0, stop: int | None = None):
    """Write the table's rows, in file order, as numbered files with increasing times."""
    table = pq.read_table(src_table)
    os.makedirs(dest, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in range(parts)[start:stop]:
        path = f"{dest}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def _rows(df):
    return sorted((normalize(tuple(r)) for r in df.collect()), key=repr)


def test_search_hits_and_status_counts_resume(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    src = str(tmp_path / "search")
    run = P.StreamRun(str(tmp_path / "hits"), str(tmp_path / "ck_hits"), max_files_per_trigger=1)
    counts = P.StreamRun(str(tmp_path / "counts"), str(tmp_path / "ck_counts"), max_files_per_trigger=2)
    _split(f"{folder}/search_responses.parquet", src, 6, 0, 3)
    P.run_search_hits(spark, src, run)
    P.run_status_by_hour(spark, src, counts)
    _split(f"{folder}/search_responses.parquet", src, 6, 3, None)
    P.run_search_hits(spark, src, run)
    P.run_search_hits(spark, src, run)
    P.run_status_by_hour(spark, src, counts)
    assert _rows(P.read_search_hits(spark, run.out)) == _rows(responses.usable_hits(spark, folder))
    batch = spark.read.parquet(f"{folder}/search_responses.parquet").dropDuplicates(["request_id"])
    from pyspark.sql import functions as F
    want = (batch.groupBy(F.window("fetched_at", "1 hour").start.alias("w"), "status").count())
    assert _rows(P.read_status_by_hour(spark, counts.out)) == _rows(want)


def test_place_details_late_rows(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    src = str(tmp_path / "details")
    run = P.StreamRun(str(tmp_path / "out"), str(tmp_path / "ck"), max_files_per_trigger=1)
    table = pq.read_table(f"{folder}/detail_responses.parquet")
    # Newest rows first, so older fetches of the same place arrive later and must not win.
    ordered = table.sort_by([("fetched_at", "descending")])
    os.makedirs(src)
    size = -(-ordered.num_rows // 4)
    for i in range(4):
        path = f"{src}/part-{i}.parquet"
        pq.write_table(ordered.slice(i * size, size), path)
        os.utime(path, (2_000_000 + i, 2_000_000 + i))
        P.run_place_details(spark, src, run)
    assert _rows(P.read_place_details(spark, run.out)) == _rows(responses.current_details(spark, folder))


def test_locations_stream_equals_batch(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    search, details = str(tmp_path / "search"), str(tmp_path / "details")
    run = P.StreamRun(str(tmp_path / "out"), str(tmp_path / "ck"), max_files_per_trigger=1)
    denied = spark.read.parquet(f"{folder}/denied_types.parquet")
    _split(f"{folder}/search_responses.parquet", search, 3, 0, 2)
    _split(f"{folder}/detail_responses.parquet", details, 3, 0, 1)
    P.run_locations(spark, search, details, denied, run)
    _split(f"{folder}/detail_responses.parquet", details, 3, 1, None)
    _split(f"{folder}/search_responses.parquet", search, 3, 2, None)
    P.run_locations(spark, search, details, denied, run)
    got = _rows(P.read_locations(spark, run.out))
    assert got == _rows(locations.locate_companies_from_responses(spark, folder))
