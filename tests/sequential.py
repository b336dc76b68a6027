"""A plain-Python, one-request-at-a-time model of the booking forms.

It applies the change requests in request_id order against in-memory sets,
the way a single web form would, and is the brute-force model that the
set-wise Spark operations are compared with on small tables.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

BLANKS = " \t\r\n"
REQUIRED = {
    ("sailors", "create"): ["email", "firstname", "surname"],
    ("sailors", "delete"): ["email"],
    ("reservations", "create"): ["start_date", "end_date", "boat_key", "responsible"],
    ("reservations", "delete"): ["rkey"],
    ("authorised", "add"): ["rkey", "sailor"],
    ("authorised", "remove"): ["rkey", "sailor"],
    ("trips", "create"): ["rkey", "takeoff", "arrival", "insurance", "skipper", "from_loc", "to_loc"],
    ("trips", "delete"): ["rkey", "takeoff"],
}


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def clean(v):
    if v is None:
        return None
    v = v.strip(BLANKS)
    return v or None


def parts(v, n):
    if v is None:
        return None
    p = [x.strip(BLANKS) for x in v.split("||")]
    return p if len(p) == n and all(p) else None


def date(v):
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def number(v, limit):
    try:
        d = Decimal(v)
    except (InvalidOperation, TypeError):
        return None
    if not d.is_finite():
        return None
    d = d.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    return d if abs(d) < limit else None


def normalised(tables_dir: str) -> list[dict]:
    seen = {}
    for r in rows(tables_dir, "change_requests"):
        seen.setdefault(r["request_id"], r)
    out = []
    for rid in sorted(seen):
        r = {k: (clean(v) if isinstance(v, str) else v) for k, v in seen[rid].items()}
        for k in ("page", "action", "stype"):
            r[k] = r[k].lower() if r[k] is not None else None
        r["_boat"] = parts(r["boat_key"], 2)
        r["_rk"] = parts(r["rkey"], 4)
        r["_from"] = parts(r["from_loc"], 2)
        r["_to"] = parts(r["to_loc"], 2)
        rk = r["_rk"]
        r["rk"] = (date(rk[0]), date(rk[1]), rk[2], rk[3]) if rk else None
        r["problem"] = problem(r)
        out.append(r)
    return out


def problem(r):
    pa = (r["page"], r["action"])
    if pa not in REQUIRED:
        return "action"
    if any(r[f] is None for f in REQUIRED[pa]):
        return "missing"
    if pa == ("sailors", "create") and r["stype"] not in ("junior", "senior"):
        return "type"
    uses_rkey = "rkey" in REQUIRED[pa]
    if (pa == ("reservations", "create") and r["_boat"] is None) or (uses_rkey and r["_rk"] is None) or (
        pa == ("trips", "create") and (r["_from"] is None or r["_to"] is None)
    ):
        return "key"
    dates = []
    if pa == ("reservations", "create"):
        dates += [r["start_date"], r["end_date"]]
    if uses_rkey:
        dates += r["_rk"][:2]
    if pa == ("trips", "create"):
        dates += [r["takeoff"], r["arrival"]]
    if pa == ("trips", "delete"):
        dates += [r["takeoff"]]
    if any(date(d) is None for d in dates):
        return "date"
    if pa == ("trips", "create"):
        if None in (number(r["_from"][0], 100), number(r["_from"][1], 1000), number(r["_to"][0], 100),
                    number(r["_to"][1], 1000)):
            return "coordinate"
    return None


def of(reqs, page, action):
    return [r for r in reqs if (r["page"], r["action"]) == (page, action)]


def create_sailors(d, reqs):
    emails = {r["email"] for r in rows(d, "sailors")}
    out = {}
    for r in of(reqs, "sailors", "create"):
        if r["problem"]:
            out[r["request_id"]] = "err"
        elif len(r["email"]) > 100 or len(r["firstname"]) > 60 or len(r["surname"]) > 60:
            out[r["request_id"]] = "err"
        elif r["email"] in emails:
            out[r["request_id"]] = "err"
        else:
            out[r["request_id"]] = "ok"
            emails.add(r["email"])
    return out


def delete_sailors(d, reqs):
    emails = {r["email"] for r in rows(d, "sailors")}
    refs = {r["sailor"] for r in rows(d, "certificates")} | {r["responsible"] for r in rows(d, "reservations")}
    refs |= {r["sailor"] for r in rows(d, "authorisations")} | {r["skipper"] for r in rows(d, "trips")}
    out = {}
    for r in of(reqs, "sailors", "delete"):
        if r["problem"]:
            out[r["request_id"]] = "err"
        elif r["email"] not in emails:
            out[r["request_id"]] = "warn"
        elif r["email"] in refs:
            out[r["request_id"]] = "err"
        else:
            out[r["request_id"]] = "ok"
            emails.discard(r["email"])
    return out


def _res_keys(d):
    return {(r["start_date"], r["end_date"], r["country"], r["cni"]) for r in rows(d, "reservations")}


def create_reservations(d, reqs):
    keys = _res_keys(d)
    boats = {(r["country"], r["cni"]) for r in rows(d, "boats")}
    seniors = {r["email"] for r in rows(d, "sailor_grades") if r["grade"] == "senior"}
    out = {}
    for r in of(reqs, "reservations", "create"):
        rid = r["request_id"]
        if r["problem"]:
            out[rid] = "err"
            continue
        s, e = date(r["start_date"]), date(r["end_date"])
        key = (s, e, r["_boat"][0], r["_boat"][1])
        if s > e or key in keys or (key[2], key[3]) not in boats:
            out[rid] = "err"
        elif len(r["responsible"]) > 50 or r["responsible"] not in seniors:
            out[rid] = "err"
        else:
            out[rid] = "ok"
            keys.add(key)
    return out


def delete_reservations(d, reqs):
    keys = _res_keys(d)
    out = {}
    for r in of(reqs, "reservations", "delete"):
        if r["problem"]:
            out[r["request_id"]] = "err"
        elif r["rk"] not in keys:
            out[r["request_id"]] = "warn"
        else:
            out[r["request_id"]] = "ok"
            keys.discard(r["rk"])
    return out


def _crew(d):
    crew = {}
    for a in rows(d, "authorisations"):
        crew.setdefault((a["start_date"], a["end_date"], a["boat_country"], a["cni"]), set()).add(a["sailor"])
    return crew


def authorise_sailors(d, reqs):
    keys = _res_keys(d)
    emails = {r["email"] for r in rows(d, "sailors")}
    crew = _crew(d)
    out = {}
    for r in of(reqs, "authorised", "add"):
        rid = r["request_id"]
        if r["problem"]:
            out[rid] = "err"
        elif r["rk"] not in keys or r["sailor"] not in emails or len(r["sailor"]) > 50:
            out[rid] = "err"
        elif r["sailor"] in crew.get(r["rk"], set()):
            out[rid] = "err"
        else:
            out[rid] = "ok"
            crew.setdefault(r["rk"], set()).add(r["sailor"])
    return out


def deauthorise_sailors(d, reqs):
    crew = _crew(d)
    responsible = {(r["start_date"], r["end_date"], r["country"], r["cni"]): r["responsible"] for r in rows(d, "reservations")}
    out = {}
    for r in of(reqs, "authorised", "remove"):
        rid = r["request_id"]
        members = crew.get(r["rk"], set()) if r["rk"] else set()
        if r["problem"]:
            out[rid] = "err"
        elif r["sailor"] == responsible.get(r["rk"]):
            out[rid] = "err"
        elif len(members) <= 1:
            out[rid] = "err"
        elif r["sailor"] not in members:
            out[rid] = "warn"
        else:
            out[rid] = "ok"
            members.discard(r["sailor"])
    return out


def register_trips(d, reqs):
    keys = _res_keys(d)
    crew = _crew(d)
    locs = {(r["latitude"], r["longitude"]) for r in rows(d, "locations")}
    stored = {}
    for t in rows(d, "trips"):
        k = (t["reservation_start_date"], t["reservation_end_date"], t["boat_country"], t["cni"])
        stored.setdefault(k, []).append((t["takeoff"], t["arrival"]))
    out = {}
    for r in of(reqs, "trips", "create"):
        rid = r["request_id"]
        if r["problem"]:
            out[rid] = "err"
            continue
        t, a = date(r["takeoff"]), date(r["arrival"])
        src = (number(r["_from"][0], 100), number(r["_from"][1], 1000))
        dst = (number(r["_to"][0], 100), number(r["_to"][1], 1000))
        k = r["rk"]
        bad = (
            t > a
            or src == dst
            or r["skipper"] not in crew.get(k, set())
            or k not in keys
            or t < k[0]
            or len(r["insurance"]) > 50
            or src not in locs
            or dst not in locs
            or any(st == t or (t < sa and st < a) for st, sa in stored.get(k, []))
        )
        if bad:
            out[rid] = "err"
        else:
            out[rid] = "ok"
            stored.setdefault(k, []).append((t, a))
    return out


def delete_trips(d, reqs):
    present = {
        (t["reservation_start_date"], t["reservation_end_date"], t["boat_country"], t["cni"], t["takeoff"])
        for t in rows(d, "trips")
    }
    out = {}
    for r in of(reqs, "trips", "delete"):
        rid = r["request_id"]
        if r["problem"]:
            out[rid] = "err"
            continue
        key = (*r["rk"], date(r["takeoff"]))
        if key not in present:
            out[rid] = "warn"
        else:
            out[rid] = "ok"
            present.discard(key)
    return out


def replay(d, reqs):
    """All pages together: the status of every request, and the tables after the last one."""
    sailors = [(r["email"], r["firstname"], r["surname"]) for r in rows(d, "sailors")]
    grades = [(r["email"], r["grade"]) for r in rows(d, "sailor_grades")]
    certified = {r["sailor"] for r in rows(d, "certificates")}
    boats = {(r["country"], r["cni"]) for r in rows(d, "boats")}
    places = {(r["latitude"], r["longitude"]) for r in rows(d, "locations")}
    booked = {(r["start_date"], r["end_date"], r["country"], r["cni"]): r["responsible"] for r in rows(d, "reservations")}
    crew = [((r["start_date"], r["end_date"], r["boat_country"], r["cni"]), r["sailor"]) for r in rows(d, "authorisations")]
    trips = [
        ((r["reservation_start_date"], r["reservation_end_date"], r["boat_country"], r["cni"]), r["takeoff"], r["arrival"], r["skipper"])
        for r in rows(d, "trips")
    ]
    out = {}

    def apply(r):
        nonlocal sailors, grades, crew, trips
        page, action, key = r["page"], r["action"], r["rk"]
        if r["problem"]:
            return "err"
        if page == "sailors":
            known = any(s[0] == r["email"] for s in sailors)
            if action == "create":
                if known or len(r["email"]) > 100 or len(r["firstname"]) > 60 or len(r["surname"]) > 60:
                    return "err"
                sailors.append((r["email"], r["firstname"], r["surname"]))
                grades.append((r["email"], r["stype"]))
                return "ok"
            if not known:
                return "warn"
            used = r["email"] in certified or r["email"] in booked.values()
            if used or any(s == r["email"] for _, s in crew) or any(t[3] == r["email"] for t in trips):
                return "err"
            sailors = [s for s in sailors if s[0] != r["email"]]
            grades = [g for g in grades if g[0] != r["email"]]
            return "ok"
        if page == "reservations" and action == "create":
            key = (date(r["start_date"]), date(r["end_date"]), *r["_boat"])
            senior = (r["responsible"], "senior") in grades and len(r["responsible"]) <= 50
            if key[0] > key[1] or key in booked or key[2:] not in boats or not senior:
                return "err"
            booked[key] = r["responsible"]
            if (key, r["responsible"]) not in crew:
                crew.append((key, r["responsible"]))
            return "ok"
        if page == "reservations":
            if key not in booked:
                return "warn"
            del booked[key]
            crew = [c for c in crew if c[0] != key]
            trips = [t for t in trips if t[0] != key]
            return "ok"
        members = {s for k, s in crew if k == key}
        if page == "authorised" and action == "add":
            known = any(s[0] == r["sailor"] for s in sailors)
            if key not in booked or not known or len(r["sailor"]) > 50 or r["sailor"] in members:
                return "err"
            crew.append((key, r["sailor"]))
            return "ok"
        if page == "authorised":
            if r["sailor"] == booked.get(key) or len(members) <= 1:
                return "err"
            if r["sailor"] not in members:
                return "warn"
            crew = [c for c in crew if c != (key, r["sailor"])]
            return "ok"
        takeoff = date(r["takeoff"])
        if action == "delete":
            if not any(t[:2] == (key, takeoff) for t in trips):
                return "warn"
            trips = [t for t in trips if t[:2] != (key, takeoff)]
            return "ok"
        arrival = date(r["arrival"])
        ends = [(number(r[e][0], 100), number(r[e][1], 1000)) for e in ("_from", "_to")]
        clash = any(t[0] == key and (t[1] == takeoff or (takeoff < t[2] and t[1] < arrival)) for t in trips)
        if clash or takeoff > arrival or ends[0] == ends[1] or not places.issuperset(ends) or len(r["insurance"]) > 50:
            return "err"
        if r["skipper"] not in members or key not in booked or takeoff < key[0]:
            return "err"
        trips.append((key, takeoff, arrival, r["skipper"]))
        return "ok"

    for r in reqs:
        out[r["request_id"]] = apply(r)
    tables = {
        "sailors": sailors,
        "sailor_grades": grades,
        "reservations": [(*k, who) for k, who in booked.items()],
        "authorisations": [(*k, who) for k, who in crew],
        "trips": [(t, a, who, *k) for k, t, a, who in trips],
    }
    return out, {name: set(found) for name, found in tables.items()}


OPS = {
    "create_sailors": create_sailors,
    "delete_sailors": delete_sailors,
    "create_reservations": create_reservations,
    "delete_reservations": delete_reservations,
    "authorise_sailors": authorise_sailors,
    "deauthorise_sailors": deauthorise_sailors,
    "register_trips": register_trips,
    "delete_trips": delete_trips,
}
