"""Plain-Python versions of the scorers and the location job, for checking the Spark jobs.

Everything here works row by row on Python lists, straight from the written
rules, with no shared code with the library.
"""

from __future__ import annotations

import functools
import math

import pyarrow.parquet as pq
import regex

WORD = regex.compile(r"[\p{L}\p{N}_]+")
LATIN1 = regex.compile(r"[\x80-\xff]")


@functools.lru_cache(maxsize=None)
def _load(folder: str, table: str) -> tuple:
    return tuple(pq.read_table(f"{folder}/{table}.parquet").to_pylist())


def load(folder: str, table: str) -> list[dict]:
    return [dict(r) for r in _load(folder, table)]


# --- scores ----------------------------------------------------------------------------

@functools.lru_cache(maxsize=None)
def lcs(a: str, b: str) -> int:
    if not a or not b:
        return 0
    prev = [0] * (len(b) + 1)
    for ch in a:
        cur = [0]
        for j, c in enumerate(b):
            cur.append(prev[j] + 1 if ch == c else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def ratio(a, b) -> int:
    if not a or not b:
        return 0
    return round(200 * lcs(a, b) / (len(a) + len(b)))


def partial(a, b) -> int:
    if not a or not b:
        return 0
    s, t = (b, a) if len(b) < len(a) else (a, b)
    n = len(s)
    best = max(lcs(s, t[i:i + n]) for i in range(len(t) - n + 1))
    return round(100 * best / n)


def tokens(s) -> list[str]:
    if s is None:
        return []
    return WORD.findall(LATIN1.sub("", s).lower())


def token_sort(a, b) -> int:
    ta, tb = tokens(a), tokens(b)
    if not ta or not tb:
        return 0
    return ratio(" ".join(sorted(ta)), " ".join(sorted(tb)))


@functools.lru_cache(maxsize=None)
def token_set(a, b) -> int:
    sa, sb = set(tokens(a)), set(tokens(b))
    if not sa or not sb:
        return 0
    i = " ".join(sorted(sa & sb))
    x = " ".join(p for p in [i, " ".join(sorted(sa - sb))] if p)
    y = " ".join(p for p in [i, " ".join(sorted(sb - sa))] if p)
    return max(ratio(i, x), ratio(i, y), ratio(x, y))


SCORERS = {"ratio": ratio, "partial": partial, "token_sort": token_sort, "token_set": token_set}


# --- responses and details ---------------------------------------------------------------

def _nulls_low(v):
    if v is None:
        return (0,)
    if isinstance(v, list):
        return (1, tuple(_nulls_low(e) for e in v))
    return (1, v)


def flat_detail(row: dict) -> dict:
    r = row["result"] or {}
    geo = (r.get("geometry") or {}).get("location") or {}
    return {"place_id": row["place_id"], "status": row["status"], "name": r.get("name"),
            "types": r.get("types"), "lat": geo.get("lat"), "lng": geo.get("lng"),
            "vicinity": r.get("vicinity"), "permanently_closed": r.get("permanently_closed"),
            "fetched_at": row["fetched_at"]}


FIELDS = ["status", "name", "types", "lat", "lng", "vicinity", "permanently_closed"]


def latest_details(folder: str) -> dict[str, dict]:
    best: dict[str, dict] = {}
    for row in load(folder, "detail_responses"):
        d = flat_detail(row)
        key = (d["fetched_at"], *[_nulls_low(d[f]) for f in FIELDS])
        old = best.get(d["place_id"])
        if old is None or key > old[0]:
            best[d["place_id"]] = (key, d)
    return {p: v[1] for p, v in best.items()}


def chosen_responses(responses: list[dict], statuses=("OK", "ZERO_RESULTS")) -> list[dict]:
    best: dict[tuple, dict] = {}
    for r in responses:
        if r["radius_m"] != 50000 or r["open_now"] is not False or r["status"] not in statuses:
            continue
        key = (r["keyword"], r["line_no"])
        if key not in best or (r["fetched_at"], r["request_id"]) > (best[key]["fetched_at"], best[key]["request_id"]):
            best[key] = r
    return list(best.values())


def searched_keywords(responses: list[dict]) -> set[str]:
    return {r["keyword"] for r in responses if r["radius_m"] == 50000 and r["open_now"] is False}


def ok_hits(chosen: list[dict]):
    for r in chosen:
        if r["status"] != "OK":
            continue
        for pos, h in enumerate(r["results"] or []):
            if h is None or h["place_id"] is None or h["name"] is None:
                continue
            yield {"request_id": r["request_id"], "keyword": r["keyword"], "line_no": r["line_no"],
                   "hit_rank": pos + 1, "place_id": h["place_id"], "name": h["name"]}


def strip(s: str) -> str:
    return s.strip()


def stages(folder: str, hits) -> list[dict]:
    """Hits with the outcome of every stage and their place's latest details."""
    details = latest_details(folder)
    denied = {r["type_name"] for r in load(folder, "denied_types")}
    out = []
    for h in hits:
        d = details.get(h["place_id"])
        h = dict(h)
        h["matched"] = token_set(h["keyword"], h["name"]) > 80
        h["with_details"] = d is not None and d["status"] == "OK"
        h["valid"] = h["with_details"] and all(d[f] is not None for f in ("name", "types", "lat", "lng"))
        h["open"] = h["valid"] and not d["permanently_closed"]
        h["denied"] = h["valid"] and any(t in denied for t in d["types"] if t is not None)
        h["relevant"] = h["open"] and not h["denied"]
        h["kept"] = h["matched"] and h["relevant"]
        h["d"] = d
        out.append(h)
    return out


def staged(folder: str, as_coded: bool = False) -> list[dict]:
    """Every hit of the chosen responses with its stage flags and record fields."""
    responses = load(folder, "search_responses")
    chosen = chosen_responses(responses)
    if as_coded:
        lines = sorted({r["line_no"] for r in responses if r["radius_m"] == 50000 and r["open_now"] is False})[:21]
        chosen = [r for r in chosen if r["line_no"] in set(lines)]
    out = stages(folder, ok_hits(chosen))
    if as_coded:
        by_request: dict[tuple, list[dict]] = {}
        for h in out:
            by_request.setdefault((h["keyword"], h["line_no"]), []).append(h)
        for hits in by_request.values():
            stopped = False
            for h in sorted(hits, key=lambda x: x["hit_rank"]):
                stop_here = (not h["matched"]) or (h["with_details"] and not h["valid"])
                stopped = stopped or stop_here
                h["stopped"] = stopped
        for h in out:
            h["kept"] = h["kept"] and not h["stopped"]
    return out


def record(h: dict) -> dict:
    d = h["d"]
    return {"keyword": h["keyword"], "line_no": h["line_no"], "hit_rank": h["hit_rank"],
            "place_id": h["place_id"], "companyKeyword": h["keyword"].replace('"', ""),
            "lat": d["lat"], "lon": d["lng"], "resultName": strip(d["name"]).lower(),
            "types": list(d["types"]), "vicinity": d["vicinity"] if d["vicinity"] is not None else "N/A"}


def records(folder: str, as_coded: bool = False, dedup: bool = True) -> list[dict]:
    recs = [record(h) for h in staged(folder, as_coded) if h["kept"]]
    if not dedup:
        return recs
    return first_per_site(recs, ("lat",) if as_coded else ("lat", "lon"))


def first_per_site(recs, on=("lat", "lon")) -> list[dict]:
    """The first record per keyword and coordinates."""
    first: dict[tuple, dict] = {}
    for r in sorted(recs, key=lambda r: (r["line_no"], r["hit_rank"])):
        first.setdefault((r["keyword"], *[r[c] for c in on]), r)
    return list(first.values())


def nested(folder: str, as_coded: bool = False) -> dict[str, list[dict]]:
    """keyword -> records in (line_no, hit_rank) order, for every searched keyword."""
    out: dict[str, list[dict]] = {k: [] for k in searched_keywords(load(folder, "search_responses"))}
    for r in sorted(records(folder, as_coded), key=lambda r: (r["line_no"], r["hit_rank"])):
        out[r["keyword"]].append(r)
    return out


def haversine(lat1, lon1, lat2, lon2) -> float:
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dlat = p2 - p1
    dlon = math.radians(lon2) - math.radians(lon1)
    h = math.sin(dlat / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dlon / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(min(h, 1.0)))
