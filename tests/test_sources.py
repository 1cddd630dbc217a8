"""Readers and writers: CSV by header name, JSON lines round trip, idempotent details upsert."""

import os

import pytest

from oracle_compare import normalize
from sitelens.jobs import locations, responses
from sitelens.jobs.companies import scan_companies_csv
from sitelens.operators.companies import filter_placeholders


def test_companies_csv_by_header_and_file_order(spark, tmp_path):
    # Invented rows: columns out of order, quoted commas, doubled quotes, empty fields, placeholders.
    lines = [
        'Ticker,Sector,Company Name,Country,Industry,Sub Industry',
        'AC,Materials,"Acme, Inc",USA,Steel,Mills',
        'ZC,Materials,"Zinc ""Best"" Co",Undefined,,Metals',
        'NL,,null,USA,Steel,',
        ',Energy,  Spaced Name  ,usa,Oil,Gas',
    ]
    path = tmp_path / "companies.csv"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    rows = scan_companies_csv(spark, str(path)).orderBy("company_id").collect()
    assert [tuple(r) for r in rows] == [
        (1, "Acme, Inc", "USA", "Materials", "Steel", "Mills"),
        (2, 'Zinc "Best" Co', "Undefined", "Materials", None, "Metals"),
        (3, "null", "USA", None, "Steel", None),
        (4, "  Spaced Name  ", "usa", "Energy", "Oil", "Gas"),
    ]


def test_companies_csv_numbering_across_splits(spark, tmp_path):
    n = 20_000
    path = tmp_path / "many.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Company Name,Country,Sector,Industry,Sub Industry\n")
        for i in range(1, n + 1):
            fh.write(f"Company {i},USA,Materials,I,S\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        rows = scan_companies_csv(spark, str(path)).select("company_id", "company_name").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == n
    assert all(r.company_name == f"Company {r.company_id}" for r in rows)


def test_unknown_column_fails(spark, data_root):
    listing = spark.read.parquet(f"{data_root}/sf0.001/company_listing.parquet")
    with pytest.raises(ValueError):
        filter_placeholders(listing, "no_such_column")


def test_locations_jsonl_round_trip_and_overwrite(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    out = str(tmp_path / "jsonl")
    first = locations.sink_locations_jsonl(spark, folder, out)
    want = sorted((normalize(tuple(r)) for r in locations.filter_nonempty_companies(spark, folder).collect()), key=repr)
    assert sorted((normalize(tuple(r)) for r in first.collect()), key=repr) == want
    first_parts = {f for f in os.listdir(out) if f.startswith("part-")}
    second = locations.sink_locations_jsonl(spark, folder, out)
    assert sorted((normalize(tuple(r)) for r in second.collect()), key=repr) == want
    assert not first_parts & set(os.listdir(out))
    text = "".join(open(f"{out}/{f}", encoding="utf-8").read() for f in os.listdir(out) if f.endswith(".json"))
    assert '"queryResultList"' in text


def test_details_upsert_is_idempotent(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    table = str(tmp_path / "details")
    once = sorted((normalize(tuple(r)) for r in responses.ingest_detail_responses(spark, folder, table).collect()), key=repr)
    twice = sorted((normalize(tuple(r)) for r in responses.ingest_detail_responses(spark, folder, table).collect()), key=repr)
    assert once == twice
    assert len({r[0] for r in once}) == len(once)
