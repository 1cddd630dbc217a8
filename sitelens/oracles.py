"""SQL stating the rows of the queries that plain SQL can express, for checking the Spark jobs.

Each ``sitelens/jobs/sql/<query>.sql`` file computes the same rows as the job
of that name, over the raw tables registered as views under their table
names.  The SQL is written for DuckDB.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    folder = resources.files("sitelens.jobs") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out


ORACLE_SQL = _load()
