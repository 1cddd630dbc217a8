"""The corpus search job, city planning, site registers and written quarantines against plain versions."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

import brute
from conftest import folders
from oracle_compare import normalize
from sitelens.functions.text import normalize_keyword
from sitelens.jobs import companies, locations, responses, search
from sitelens.operators import coverage


def _flat(records):
    return sorted((normalize(tuple(r)) for r in records), key=repr)


@pytest.mark.parametrize("folder", folders())
def test_locate_companies(spark, folder, tmp_path):
    hits = [r.asDict() for r in search.top_hits_per_request(spark, folder).collect()]
    staged = brute.stages(folder, hits)
    want = {}
    for r in sorted(brute.first_per_site(brute.record(h) for h in staged if h["kept"]),
                    key=lambda r: (r["line_no"], r["hit_rank"])):
        want.setdefault(r["companyKeyword"], []).append(
            (r["companyKeyword"], (r["lat"], r["lon"]), r["resultName"], tuple(r["types"]), r["vicinity"]))
    got = {r.companyName: [tuple(e) for e in r.queryResultList]
           for r in search.locate_companies(spark, folder, str(tmp_path / "out")).collect()}
    assert want and normalize(sorted(got.items())) == normalize(sorted(want.items()))
    bad = {(h["keyword"], h["line_no"], h["hit_rank"]) for h in staged
           if h["matched"] and h["with_details"] and not h["valid"]}
    written = spark.read.parquet(str(tmp_path / "out_quarantine")).collect()
    assert {(r.keyword, r.line_no, r.hit_rank) for r in written} == bad


@pytest.mark.parametrize("folder", folders())
def test_written_quarantines(spark, folder, tmp_path):
    path = str(tmp_path / "records")
    locations.nearby_locations(spark, folder, path)
    want = {(h["keyword"], h["line_no"], h["hit_rank"]) for h in brute.staged(folder)
            if h["matched"] and h["with_details"] and not h["valid"]}
    assert {(r.keyword, r.line_no, r.hit_rank) for r in spark.read.parquet(path).collect()} == want

    path = str(tmp_path / "invalid")
    checked = responses.quarantine_invalid_records(spark, folder, path)
    assert _flat(spark.read.parquet(path).collect()) == _flat(checked.where("reject_reason is not null").collect())

    path = str(tmp_path / "hits")
    responses.ingest_search_responses(spark, folder, quarantine_path=path)
    want = {(r["request_id"], i + 1) for r in brute.load(folder, "search_responses") if r["status"] == "OK"
            for i, h in enumerate(r["results"] or []) if h is None or h["place_id"] is None or h["name"] is None}
    assert {(r.request_id, r.hit_rank) for r in spark.read.parquet(path).collect()} == want


@pytest.mark.parametrize("folder", folders())
def test_company_site_register(spark, folder):
    sites = {}
    for r in brute.records(folder):
        sites.setdefault(r["keyword"], []).append(r)
    listing = spark.read.parquet(f"{folder}/company_listing.parquet").where("company_name is not null")
    want = [(c.company_id, c.company_name, c.country, c.sector, c.ticker, s["place_id"], s["resultName"], s["lat"],
             s["lon"], s["vicinity"])
            for c in listing.withColumn("keyword", normalize_keyword("company_name")).collect()
            for s in sites.get(c.keyword, [])]
    assert want and _flat(locations.company_site_register(spark, folder).collect()) == _flat(want)


def test_site_changes(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    tables = {t: brute.load(folder, t) for t in ("search_responses", "detail_responses")}
    cutoff = max(r["fetched_at"] for rows in tables.values() for r in rows) - dt.timedelta(days=7)
    for t in tables:
        old = pq.read_table(f"{folder}/{t}.parquet", filters=[("fetched_at", "<=", cutoff)])
        pq.write_table(old, tmp_path / f"{t}.parquet")
    pq.write_table(pq.read_table(f"{folder}/denied_types.parquet"), tmp_path / "denied_types.parquet")
    before, after = ({(r["keyword"], r["lat"], r["lon"]): r["place_id"] for r in brute.records(f)}
                     for f in (str(tmp_path), folder))
    want = [(*k, "gained", p) for k, p in after.items() if k not in before]
    want += [(*k, "lost", p) for k, p in before.items() if k not in after]
    assert want and _flat(locations.site_changes(spark, folder).collect()) == _flat(want)
    assert locations.site_changes(spark, folder, days=0).count() == 0


def test_planning_cities_writes_only_counts(spark, monkeypatch):
    """Lists of the cities near each place would grow with the product of both tables."""
    written, write = [], coverage.staged
    monkeypatch.setattr(coverage, "staged", lambda df, name: written.append(df.dtypes) or write(df, name))
    places = spark.createDataFrame([(40.0, -74.0), (40.0, -74.0), (40.3, -74.0), (45.0, -80.0), (None, -74.0)],
                                   "lat double, lon double")
    centres = spark.createDataFrame([(1, 40.6, -74.0), (2, 40.2, -74.0), (3, 40.1, -74.0), (4, 45.0, -80.0)],
                                    "line_no long, lat double, lon double")
    assert [tuple(r) for r in coverage.covering_centres(centres, places, 9).collect()] == [(1, 2, 3, 3), (2, 4, 1, 4)]
    assert written and not any(kind.startswith("array") for columns in written for _, kind in columns)
