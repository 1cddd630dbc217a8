"""Location jobs against the plain row-by-row version of the same rules."""

import pytest

import brute
from conftest import folders
from oracle_compare import normalize
from sitelens.jobs import locations, matching, responses


def _record_key(r):
    return (r["keyword"], r["line_no"], r["hit_rank"])


@pytest.mark.parametrize("folder", folders())
def test_nearby_locations(spark, folder):
    want = {_record_key(r): r for r in brute.records(folder)}
    got = {(r.keyword, r.line_no, r.hit_rank): r.asDict() for r in locations.nearby_locations(spark, folder).collect()}
    assert set(got) == set(want)
    for key, row in got.items():
        assert normalize(row) == normalize(want[key]), key


def _nested_rows(nested):
    out = {}
    for keyword, recs in nested.items():
        out[keyword.replace('"', "")] = [
            (r["companyKeyword"], (r["lat"], r["lon"]), r["resultName"], tuple(r["types"]), r["vicinity"])
            for r in recs]
    return out


def _spark_nested(df):
    return {r.companyName: [(e.companyKeyword, (e.geometry.lat, e.geometry.lon), e.resultName,
                             tuple(e.types), e.vicinity) for e in r.queryResultList] for r in df.collect()}


@pytest.mark.parametrize("folder", folders())
@pytest.mark.parametrize("as_coded", [False, True])
def test_locate_companies_from_responses(spark, folder, as_coded):
    want = {k: v for k, v in _nested_rows(brute.nested(folder, as_coded)).items() if v}
    job = locations.locate_companies_as_coded if as_coded else locations.locate_companies_from_responses
    got = _spark_nested(job(spark, folder))
    assert set(got) == set(want)
    for name in want:
        assert normalize(got[name]) == normalize(want[name]), name


@pytest.mark.parametrize("folder", folders())
def test_nest_counts_and_summaries(spark, folder):
    nested = brute.nested(folder)
    got = {r.keyword: r for r in locations.nest_locations(spark, folder).collect()}
    assert set(got) == set(nested)
    assert all(len(got[k].queryResultList) == len(v) for k, v in nested.items())
    counts = {r.keyword: (r.label, r.locations) for r in locations.location_counts(spark, folder).collect()}
    assert counts == {k: (k.upper(), len(v)) for k, v in nested.items()}
    summary = {r.keyword: (r.locations, r.found) for r in locations.run_summary(spark, folder).collect()}
    assert summary == {k: (len(v), len(v) > 0) for k, v in nested.items()}
    missing = {r.keyword for r in locations.companies_without_locations(spark, folder).collect()}
    assert missing == {k for k, v in nested.items() if not v}
    nonempty = {r.companyName for r in locations.filter_nonempty_companies(spark, folder).collect()}
    assert nonempty == {k.replace('"', "") for k, v in nested.items() if v}


@pytest.mark.parametrize("folder", folders())
def test_filter_funnel_and_denied_drops(spark, folder):
    staged = brute.staged(folder)
    kws = brute.searched_keywords(brute.load(folder, "search_responses"))
    recs = brute.records(folder)
    got = {r.keyword: r for r in locations.filter_funnel(spark, folder).collect()}
    assert set(got) == kws
    for k in kws:
        mine = [h for h in staged if h["keyword"] == k]
        want = (len(mine), sum(h["matched"] for h in mine),
                sum(h["matched"] and h["with_details"] for h in mine),
                sum(h["matched"] and h["valid"] for h in mine),
                sum(h["matched"] and h["open"] for h in mine),
                sum(h["kept"] for h in mine), sum(r["keyword"] == k for r in recs))
        row = got[k]
        assert (row.hits, row.matched, row.with_details, row.valid, row.open, row.relevant, row.located) == want
        assert list(want) == sorted(want, reverse=True)
    denied = {r["type_name"] for r in brute.load(folder, "denied_types")}
    dropped = [h for h in staged if h["matched"] and h["open"] and h["denied"]]
    want = {}
    for t in denied:
        mine = [h for h in dropped if t in set(h["d"]["types"])]
        if mine:
            want[t] = (len({h["place_id"] for h in mine}), len(mine))
    got = {r.type_name: (r.places, r.hits) for r in locations.denied_type_drops(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("folder", folders())
def test_dedup_and_shared_sites(spark, folder):
    raw = brute.records(folder, dedup=False)
    first = {}
    for r in sorted(raw, key=lambda r: (r["line_no"], r["hit_rank"])):
        first.setdefault((r["keyword"], r["lat"], r["lon"]), r)
    got = {(r.keyword, r.lat, r.lon): (r.line_no, r.hit_rank, r.place_id)
           for r in locations.dedup_locations(spark, folder).collect()}
    assert got == {k: (v["line_no"], v["hit_rank"], v["place_id"]) for k, v in first.items()}
    first = {}
    for r in sorted(raw, key=lambda r: (r["line_no"], r["hit_rank"])):
        first.setdefault((r["keyword"], r["resultName"], tuple(r["types"]), r["lat"], r["lon"]), r)
    got = {(r.keyword, r.resultName, tuple(r.types), r.lat, r.lon): (r.line_no, r.hit_rank)
           for r in locations.dedup_records(spark, folder).collect()}
    assert got == {k: (v["line_no"], v["hit_rank"]) for k, v in first.items()}
    recs = brute.records(folder)
    owners = {}
    for r in recs:
        owners.setdefault(r["place_id"], set()).add(r["keyword"])
    want = {p: (len(k), sorted(k)) for p, k in owners.items() if len(k) >= 2}
    got = {r.place_id: (r.companies, list(r.keywords)) for r in locations.shared_sites(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("folder", folders())
def test_city_reports(spark, folder):
    recs = brute.records(folder)
    cities = {}
    for row in brute.load(folder, "city_lines"):
        if row["line_no"] != 0:
            cities[row["line_no"]] = row["line"].strip().split(";")[0]
    want = {}
    for r in recs:
        n, kws = want.get(r["line_no"], (0, set()))
        want[r["line_no"]] = (n + 1, kws | {r["keyword"]})
    got = {r.line_no: (r.city, r.locations, r.companies) for r in locations.locations_per_city(spark, folder).collect()}
    assert got == {line: (cities.get(line), n, len(k)) for line, (n, k) in want.items()}
    resp = [r for r in brute.load(folder, "search_responses") if r["radius_m"] == 50000 and r["open_now"] is False]
    searched = {}
    for r in resp:
        searched.setdefault(r["keyword"], set()).add(r["line_no"])
    with_sites = {}
    for r in recs:
        with_sites.setdefault(r["keyword"], set()).add(r["line_no"])
    got = {r.keyword: (r.searched, r.with_sites, round(r.share, 9))
           for r in locations.company_city_coverage(spark, folder).collect()}
    assert got == {k: (len(v), len(with_sites.get(k, ())), round(len(with_sites.get(k, ())) / len(v), 9))
                   for k, v in searched.items()}


@pytest.mark.parametrize("folder", folders(("sf0.001", "odd")))
def test_take_while_and_filter(spark, folder):
    hits = {}
    for h in brute.ok_hits(brute.load(folder, "search_responses")):
        hits[(h["request_id"], h["hit_rank"])] = h
    by_request = {}
    for h in hits.values():
        by_request.setdefault(h["request_id"], []).append(h)
    want = set()
    for rid, hs in by_request.items():
        for h in sorted(hs, key=lambda x: x["hit_rank"]):
            if brute.token_set(h["keyword"], h["name"]) <= 80:
                break
            want.add((rid, h["hit_rank"]))
    got = {(r.request_id, r.hit_rank) for r in matching.take_while_matching(spark, folder).collect()}
    assert got == want
    want = {k for k, h in hits.items() if brute.token_sort(h["keyword"], h["name"]) > 60}
    got = {(r.request_id, r.hit_rank) for r in
           matching.fuzzy_name_filter(spark, folder, scorer_name="token_sort", threshold=60).collect()}
    assert got == want


@pytest.mark.parametrize("folder", folders(("sf0.001", "odd")))
def test_compare_results(spark, folder):
    a = {k: v for k, v in _nested_rows(brute.nested(folder)).items() if v}
    b = {k: v for k, v in _nested_rows(brute.nested(folder, True)).items() if v}
    want = {}
    for name in set(a) | set(b):
        state = ("only_b" if name not in a else "only_a" if name not in b
                 else "same" if normalize(a[name]) == normalize(b[name]) else "differs")
        want[name] = (state, len(a.get(name, [])), len(b.get(name, [])))
    got = {r.companyName: (r.state, r.n_a, r.n_b) for r in locations.compare_results(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("folder", folders(("sf0.001", "odd")))
def test_details_refetch_queue(spark, folder):
    import datetime as dt

    hits = list(brute.ok_hits(brute.load(folder, "search_responses")))
    places = {h["place_id"] for h in hits if brute.token_set(h["keyword"], h["name"]) > 80}
    details = brute.latest_details(folder)
    newest = max(r["fetched_at"] for r in brute.load(folder, "detail_responses"))
    cutoff = newest - dt.timedelta(days=14)
    want = {}
    for p in places:
        d = details.get(p)
        if d is None:
            want[p] = "missing"
        elif d["status"] != "OK":
            want[p] = "failed"
        elif d["fetched_at"] < cutoff:
            want[p] = "stale"
    got = {r.place_id: r.reason for r in responses.details_refetch_queue(spark, folder).collect()}
    assert got == want
