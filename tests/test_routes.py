"""Routes, certificates for the waters they cross, and tables reduced to consistent rows."""

import datetime as dt
from decimal import Decimal

import pytest

from bosun.model import TABLES
from bosun.plans import routes
from bosun.sources import consistency
from bosun.sources.tables import Booking
from tests.compare import assert_same_rows

D, T = dt.date, dt.datetime
RK = (D(2025, 6, 1), D(2025, 6, 9), "Portugal", "b1")


@pytest.mark.parametrize(
    "query,sql",
    [(routes.route_clearance, routes.ROUTE_CLEARANCE_SQL), (routes.audit_routes, routes.AUDIT_ROUTES_SQL)],
    ids=["route_clearance", "audit_routes"],
)
def test_matches_sql(spark, tables_dir, query, sql):
    assert_same_rows(query(Booking(spark, tables_dir)), tables_dir, sql)


@pytest.fixture(scope="module")
def crossed(spark):
    """Two trips of one boat and their routes, made up for the test."""

    def crossing(day, place, waters):
        return (D(2025, 6, day), *RK, place, waters)

    def trip(day, skipper):
        return (D(2025, 6, day), D(2025, 6, day + 1), "policy", None, None, None, None, skipper, *RK)

    rows = {
        "trips": [trip(1, "s1"), trip(1, "s1"), trip(4, "s1")],
        "boats": [("Portugal", 2001, "b1", "Boat", None, "A")],
        "certificates": [
            (T(2025, 1, 1), T(2025, 6, 2, 0, 30), "s1", "A"),
            (T(2025, 2, 1), T(2026, 1, 1), "s1", "A"),
            (T(2025, 3, 1), T(2026, 1, 1), "s1", "B"),
        ],
        "certificate_jurisdictions": [("North", "s1", T(2025, 1, 1)), ("South", "s1", T(2025, 2, 1)), ("Open", "s1", T(2025, 3, 1))],
        "trip_crossings": [
            crossing(1, 1, "North"), crossing(1, 2, "South"), crossing(1, 2, "South"), crossing(1, 3, "North"),
            crossing(4, 1, "South"), crossing(4, 2, "Open"), crossing(4, 2, "North"), crossing(4, 5, "north"),
            crossing(7, 2, "South"),
        ],
        "jurisdictions": [
            ("North", "National", "Portugal"), ("South", "National", None), ("Open", "International Waters", None),
            ("Far", "International Waters", "Portugal"), ("Lost", "National", "Atlantis"),
        ],
        "countries": [("Portugal", "PRT", "flag")],
    }
    return Booking(spark, **{name: spark.createDataFrame(part, TABLES[name].schema) for name, part in rows.items()})


def test_clearance_by_hand(crossed):
    found = {r.takeoff.day: tuple(r)[-3:] for r in routes.route_clearance(crossed).collect()}
    assert found == {1: (2, 0, None), 4: (4, 3, "North")}


def test_findings_by_hand(crossed):
    found = {(r.rule, r.takeoff and r.takeoff.day, r.sequence_no, r.jurisdiction) for r in routes.audit_routes(crossed).collect()}
    assert found == {
        ("trip", 7, None, None), ("position", 4, 2, None), ("gap", 4, 3, None), ("gap", 7, 1, None),
        ("jurisdiction", 4, 5, "north"),
        ("country", None, None, "South"), ("country", None, None, "Far"), ("country", None, None, "Lost"),
    }


def test_consistent_tables(spark, tables_dir, tmp_path):
    """The counts equal the SQL's, and a second run finds nothing left to drop."""
    summary = consistency.build_tables(Booking(spark, tables_dir), str(tmp_path / "first"))
    assert_same_rows(summary, tables_dir, consistency.BUILD_CONSISTENT_TABLES_SQL)
    again = consistency.build_tables(Booking(spark, str(tmp_path / "first" / "tables")), str(tmp_path / "second"))
    kept = {r.table_name: r.rows_kept for r in summary.collect()}
    assert {r.table_name: tuple(r)[1:] for r in again.collect()} == {t: (n, 0, 0, 0, n) for t, n in kept.items()}


def test_rows_drop_in_steps(spark):
    """Rows that share a key all go, then those that break a rule, then those without a kept parent."""

    def table(name, rows):
        return spark.createDataFrame(rows, TABLES[name].schema)

    countries = table("countries", [("P", "AAA", "x"), ("Q", "AAA", "x"), ("R", "BBB", "x"), ("R", "BBB", "x")])
    judged = consistency.judge_rows(countries, "countries", {})
    assert {r.name: r.dropped_by for r in judged.collect()} == {"P": "key", "Q": "key", "R": None}
    kept = {"countries": table("countries", [("R", "BBB", "x")]), "boat_classes": table("boat_classes", [("A", Decimal(9))])}
    boats = [("b1", "R", 2001, "One"), ("b1", "R", 2001, "Two"), ("b2", "P", 2001, "x"), ("b3", "P", 1850, "x"), ("b4", "R", 2001, "x")]
    boats = table("boats", [(country, year, cni, name, Decimal(8), "A") for cni, country, year, name in boats])
    found = sorted((r.cni, r.dropped_by or "") for r in consistency.judge_rows(boats, "boats", kept).collect())
    assert found == [("b1", "key"), ("b1", "key"), ("b2", "reference"), ("b3", "rule"), ("b4", "")]


def test_rows_are_dealt_out_once(spark, odd_dir):
    db = Booking(spark, odd_dir)
    kept = {name: db[name] for name in ("sailors", "reservations", "locations")}
    plan = consistency.judge_rows(db.trips, "trips", kept)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
