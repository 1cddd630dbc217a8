"""Running a job and the SQL stating its rows over the same tables, and comparing the rows."""

from __future__ import annotations

import datetime as dt
import importlib
import math

import duckdb

TABLES = ("company_listing", "city_lines", "places", "search_responses", "detail_responses", "denied_types")
JOB_MODULES = ("companies", "cities", "responses", "matching", "locations", "search", "streaming")


def find_job(name: str):
    """The job function of that name in the ``sitelens.jobs`` modules."""
    for module in JOB_MODULES:
        mod = importlib.import_module(f"sitelens.jobs.{module}")
        if callable(getattr(mod, name, None)):
            return getattr(mod, name)
    raise KeyError(name)


def normalize(value):
    """A hashable, comparable form: floats rounded, timestamps as naive UTC, lists as tuples."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def sort_key(row):
    return repr(row)


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return sorted((normalize(tuple(r)) for r in con.sql(sql).fetchall()), key=sort_key)


def spark_rows(df) -> list[tuple]:
    return sorted((normalize(tuple(r)) for r in df.collect()), key=sort_key)


def diff(a: list, b: list, limit: int = 5) -> str:
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark-only {only_a}\nsql-only {only_b}"
