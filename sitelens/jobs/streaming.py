"""Streaming jobs over the response logs in a folder of raw tables.

Each job streams the log files under the folder (``<table>.parquet``, a file
or a folder of files), runs until everything available has been processed,
and returns the resulting table.  Passing the same ``out`` and ``checkpoint``
again resumes where the previous run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitelens.session import fresh_dir, table_path
from sitelens.streaming import pipelines as P


def _run_paths(spark: SparkSession, name: str, out: str | None, checkpoint: str | None,
               max_files_per_trigger: int | None) -> P.StreamRun:
    base = fresh_dir(spark, name)
    return P.StreamRun(out or f"{base}/out", checkpoint or f"{base}/checkpoint", max_files_per_trigger)


def stream_search_hits(spark: SparkSession, folder: str, out: str | None = None,
                       checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the search response log into the hits table (and its quarantine)."""
    run = _run_paths(spark, "stream_hits", out, checkpoint, max_files_per_trigger)
    P.run_search_hits(spark, table_path(folder, "search_responses"), run)
    return P.read_search_hits(spark, run.out)


def stream_place_details(spark: SparkSession, folder: str, out: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the details log into the current details table."""
    run = _run_paths(spark, "stream_details", out, checkpoint, max_files_per_trigger)
    P.run_place_details(spark, table_path(folder, "detail_responses"), run)
    return P.read_place_details(spark, run.out)


def stream_status_by_hour(spark: SparkSession, folder: str, out: str | None = None,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the search response log into distinct request counts per hour and status."""
    run = _run_paths(spark, "stream_status", out, checkpoint, max_files_per_trigger)
    P.run_status_by_hour(spark, table_path(folder, "search_responses"), run)
    return P.read_status_by_hour(spark, run.out)


def locate_companies_stream(spark: SparkSession, folder: str, out: str | None = None,
                            checkpoint: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream both response logs into the per-company location result."""
    run = _run_paths(spark, "stream_locations", out, checkpoint, max_files_per_trigger)
    P.run_locations(spark, table_path(folder, "search_responses"), table_path(folder, "detail_responses"),
                    P.denied_table(spark, folder), run)
    return P.read_locations(spark, run.out)
