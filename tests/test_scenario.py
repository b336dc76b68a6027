"""A small season worked out by hand: what every analytical query and check says about it.

Sailors, boats and places are made up for the test.  Sailors s3 and s5 are
juniors; s4 and s5 share a surname.  Every certificate lasts all of 2025.
"""

import datetime as dt
from decimal import Decimal

import pytest

from bosun.model import TABLES
from bosun.plans import analytics, reports, rules, view
from bosun.sources.tables import Booking

D = dt.date
L1, L2, L3 = (("38.000000", "-9.000000"), ("37.000000", "-8.000000"), ("36.000000", "-6.000000"))
SURNAMES = {"s1": "Reis", "s2": "Vaz", "s3": "Lopes", "s4": "Moreno", "s5": "Moreno", "s6": "Dias"}
CLASSES = {"A": "10.00", "B": "15.00", "Y": "30.00"}
B1 = (D(2025, 6, 1), D(2025, 6, 5), "Portugal", "b1")
B2 = (D(2025, 7, 10), D(2025, 7, 15), "Portugal", "b2")
B3 = (D(2025, 8, 1), D(2025, 8, 5), "Spain", "b3")
B4 = (D(2025, 9, 1), D(2025, 9, 3), "Portugal", "b4")
B5 = (D(2025, 10, 1), D(2025, 10, 2), "Britain", "b5")
CREWS = {B1: ["s4", "s3"], B2: ["s1", "s2"], B3: ["s6", "s5"], B4: ["s2", "s1"], B5: ["s6", "s4"]}
SCOPES = [("s4", "A", ["Portugal", "Spain"]), ("s4", "B", ["Portugal"]), ("s1", "B", ["Portugal", "Spain", "Romania"]),
          ("s2", "A", ["Switzerland"]), ("s6", "B", ["Portugal", "Britain"])]


def _trip(rk, days, skipper, start, end):
    return (rk[0], rk[0] + dt.timedelta(days), "policy", *map(Decimal, start + end), skipper, *rk)


@pytest.fixture(scope="module")
def season(spark):
    def table(name, rows):
        return spark.createDataFrame(rows, TABLES[name].schema)

    countries = ["Portugal", "Spain", "Britain", "Romania", "Switzerland", "Norway"]
    places = [(*L1, "l1", "Portugal"), (*L2, "l2", "Portugal"), (*L3, "l3", "Spain"), ("51.000000", "1.000000", "l4", "Britain"),
              ("44.000000", "29.000000", "l5", "Romania"), ("46.000000", "6.000000", "l6", "Switzerland")]
    issued = {pair: dt.datetime(2024, 12, i + 1) for i, pair in enumerate((s, c) for s, c, _ in SCOPES)}
    boats = [("Portugal", "b1", "8.50", "A"), ("Portugal", "b2", "12.00", "B"), ("Spain", "b3", "11.20", "B"),
             ("Portugal", "b4", "24.00", "Y"), ("Britain", "b5", "9.80", "A"), ("Romania", "b6", "7.00", "A")]
    return Booking(
        spark,
        countries=table("countries", [(c, c[:3].upper(), f"{c}.png") for c in countries]),
        boat_classes=table("boat_classes", [(c, Decimal(n)) for c, n in CLASSES.items()]),
        locations=table("locations", [(Decimal(a), Decimal(b), n, c) for a, b, n, c in places]),
        sailors=table("sailors", [(s, s.upper(), name) for s, name in SURNAMES.items()]),
        sailor_grades=table("sailor_grades", [(s, "junior" if s in ("s3", "s5") else "senior") for s in SURNAMES]),
        certificates=table("certificates", [(t, dt.datetime(2026, 1, 1), s, c) for (s, c), t in issued.items()]),
        certificate_scopes=table(
            "certificate_scopes", [(n, Decimal(CLASSES[c]), s, issued[s, c]) for s, c, where in SCOPES for n in where]
        ),
        boats=table("boats", [(flag, 2000, cni, cni.upper(), Decimal(n), c) for flag, cni, n, c in boats]),
        reservations=table("reservations", [(*rk, crew[0]) for rk, crew in CREWS.items()]),
        authorisations=table("authorisations", [(*rk, s) for rk, crew in CREWS.items() for s in crew]),
        trips=table("trips", [_trip(B1, 3, "s4", L1, L2), _trip(B2, 4, "s1", L2, L1), _trip(B3, 3, "s6", L3, L2),
                              _trip(B4, 2, "s2", L1, L3)]),
        date_interval=table("date_interval", [rk[:2] for rk in CREWS]),
    )


def _rows(df):
    return sorted(tuple(r) if len(r) > 1 else r[0] for r in df.collect())


def test_boats(season):
    assert _rows(analytics.boats_used(season)) == ["B1", "B2", "B3", "B4"]
    assert _rows(analytics.boats_unused(season)) == ["B5", "B6"]
    assert _rows(analytics.boats_unused_strict(season).select("name")) == ["B5", "B6"]
    assert _rows(analytics.boats_by_responsible(season, "POR", "eno")) == ["B1"]
    assert _rows(analytics.countries_most_boats(season)) == ["Portugal"]


def test_sailors(season):
    assert _rows(analytics.uncertified_skippers(season)) == ["S2 Vaz"]
    without_s6 = season.replace(certificates=season.certificates.filter("sailor <> 's6'"))
    assert _rows(analytics.uncertified_skippers(without_s6)) == ["S2 Vaz", "S6 Dias"]
    assert _rows(analytics.multi_certified_sailors(season).select("sailor")) == ["s4"]
    assert _rows(analytics.sailed_every_location(season, "Portugal")) == ["s1", "s4"]
    assert _rows(analytics.most_skipped_trips(season)) == ["s4", "s6"]
    assert _rows(analytics.longest_total_duration(season)) == [("s1", *B2, 4)]


def test_trips(season):
    flows = _rows(view.country_trip_flows(season))
    assert [r[:2] + r[-1:] for r in flows] == [("Portugal", "Portugal", 2), ("Portugal", "Spain", 1), ("Spain", "Portugal", 1)]


def test_occupancy(season):
    days = {r.cni: (r.month, r.reserved_days, r.sailed_days) for r in reports.boat_occupancy(season).collect()}
    assert days["b2"] == (D(2025, 7, 1), 6, 5) and days["b5"] == (D(2025, 10, 1), 2, 0) and len(days) == 5
    free = reports.boat_free_periods(season, D(2025, 6, 1), D(2025, 6, 30)).filter("cni IN ('b1', 'b6')")
    assert _rows(free.select("cni", "free_from", "days")) == [("b1", D(2025, 6, 6), 25), ("b6", D(2025, 6, 1), 30)]
    ready = {r.cni: (r.crew, r.qualified) for r in reports.reservation_readiness(season).collect()}
    assert ready == {"b1": (2, 1), "b2": (2, 1), "b3": (2, 1), "b4": (2, 0), "b5": (2, 1)}


# What each check finds here beyond nothing or one total: trips whose skipper lacks a valid certificate.
@pytest.mark.parametrize("name", [n for n in rules.CHECKS if n not in (
    "check_certificate_coverage", "check_not_null", "check_column_widths")])
def test_nothing_breaks_a_rule(season, name):
    assert rules.CHECKS[name](season).count() == 0


def test_a_trip_into_the_far_future_overlaps_the_next(season, spark):
    endless = (B1[0], D(9999, 12, 31), "policy", *map(Decimal, L1 + L2), "s4", *B1)
    later = _trip((B1[0] + dt.timedelta(2), *B1[1:]), 1, "s4", L1, L2)[:8] + B1
    db = season.replace(trips=spark.createDataFrame([endless, later], TABLES["trips"].schema))
    assert rules.check_trip_overlap(db).count() == 1


def test_overlapping_certificates_and_zoneless_times(season, spark):
    """Clocks change in Lisbon at 01:00 on this day, which must not move a stored time."""
    time = dt.datetime(2024, 3, 31, 1, 30)
    rows = [(time, dt.datetime(2025, 1, 1), "s1", "A"), (dt.datetime(2024, 12, 31), dt.datetime(2026, 1, 1), "s1", "A"),
            (time, dt.datetime(2025, 1, 1), "s1", "A")]
    db = season.replace(certificates=spark.createDataFrame(rows, TABLES["certificates"].schema))
    assert _rows(rules.check_certificate_issue_order(db).select("issue_a", "issue_b")) == [(time, rows[1][0])]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Lisbon")
    try:
        found = [str(tuple(r)) for r in rules.check_primary_keys(db).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len(found) == 1 and "2024-03-31 01:30:00" in found[0]
