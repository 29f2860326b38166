"""A plain-Python sequential page scan, used as the oracle of the feed jobs.

It walks every archived poll offset by offset exactly as a single-threaded
fetch loop would, so the distributed set-based jobs can be checked against it.
"""

from __future__ import annotations

import json
from collections import defaultdict

import duckdb

INTEGER_FIELDS = {
    "availability": ["numbikesavailable", "numdocksavailable", "mechanical", "ebike", "capacity"],
    "stations": ["capacity"],
}


def load_pages(path):
    con = duckdb.connect()
    cols = "page_id, feed, endpoint, batch_stamp, feed_offset, page_limit, http_status, landed_at, body"
    return [dict(zip(cols.split(", "), r)) for r in con.execute(f"SELECT {cols} FROM '{path}'").fetchall()]


def polls(pages):
    out = defaultdict(list)
    for p in pages:
        out[(p["feed"], p["endpoint"], p["batch_stamp"])].append(p)
    return out


def _json(body):
    if body is None:
        return None, False
    try:
        return json.loads(body), True
    except ValueError:
        return None, False


def scan(poll_pages):
    """Returns (selected pages with parsed bodies, reason or None)."""
    counted = {}
    for p in poll_pages:
        if p["http_status"] != 200:
            continue
        best = counted.get(p["feed_offset"])
        if best is None or (p["landed_at"], p["page_id"]) > (best["landed_at"], best["page_id"]):
            counted[p["feed_offset"]] = p
    limit = poll_pages[0]["page_limit"]
    offset, selected = 0, []
    while True:
        page = counted.get(offset)
        if page is None:
            return selected, "missing_page"
        body, ok = _json(page["body"])
        if not ok:
            selected.append((page, None, True))
            return selected, "unreadable_page"
        results = body.get("results") if isinstance(body, dict) else None
        results = results if isinstance(results, list) else []
        short = len(results) < page["page_limit"]
        selected.append((page, results, short))
        if short:
            return selected, None
        offset += limit


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def flag(v):
    return isinstance(v, str) and v.strip().lower() == "oui"


def coord(geo, key):
    if not isinstance(geo, dict):
        return None
    v = geo.get(key)
    return float(v) if (isinstance(v, (int, float)) and not isinstance(v, bool)) else None


def as_int(v):
    return v if is_int(v) and -(2**31) <= v < 2**31 else None


def map_record(feed, r, stamp):
    if not isinstance(r, dict):
        r = {}
    geo = r.get("coordonnees_geo")
    if feed == "availability":
        return (
            text(r.get("stationcode")), text(r.get("name")), as_int(r.get("numbikesavailable")),
            as_int(r.get("numdocksavailable")), as_int(r.get("mechanical")), as_int(r.get("ebike")),
            flag(r.get("is_installed")), flag(r.get("is_renting")), flag(r.get("is_returning")),
            coord(geo, "lon"), coord(geo, "lat"), text(r.get("duedate")),
            text(r.get("nom_arrondissement_communes")), as_int(r.get("capacity")), stamp,
        )
    return (
        text(r.get("stationcode")), text(r.get("name")), as_int(r.get("capacity")),
        coord(geo, "lon"), coord(geo, "lat"), text(r.get("station_opening_hours")), stamp,
    )


def ingest(pages, feed):
    rows, failures = [], {}
    for key, poll_pages in polls(pages).items():
        if key[0] != feed:
            continue
        selected, reason = scan(poll_pages)
        records = [r for _, results, _ in selected if results for r in results]
        if reason is None:
            for r in records:
                if not isinstance(r, dict) or any(
                    f in r and r[f] is not None and not is_int(r[f]) for f in INTEGER_FIELDS[feed]
                ):
                    reason = "wrong_type"
                    break
        if reason:
            failures[key] = reason
            continue
        rows += [map_record(feed, r, key[2]) for r in records]
    return rows, failures


def overlaps(pages):
    out = []
    for key, poll_pages in polls(pages).items():
        selected, _ = scan(poll_pages)
        seen = defaultdict(set)
        for page, results, _ in selected:
            for r in results or []:
                seen[json.dumps(r, sort_keys=True)].add((page["page_id"], page["feed_offset"]))
        for ident, where in seen.items():
            if len(where) >= 2:
                offs = [o for _, o in where]
                out.append((*key, text(json.loads(ident).get("stationcode")), len(where), min(offs), max(offs)))
    return out
