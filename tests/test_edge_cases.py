"""Semantics that are easy to get wrong, on small hand-built tables (all made up for the test)."""

import datetime as dt
from decimal import Decimal

from bosun.model import TABLES
from bosun.plans import analytics
from bosun.sources.tables import Booking

D = dt.date


def _df(spark, name, rows):
    return spark.createDataFrame(rows, TABLES[name].schema)


def _trip(rk, takeoff, arrival, skipper="s@x", frm=("1.000000", "2.000000"), to=("3.000000", "4.000000")):
    return (takeoff, arrival, "ins", Decimal(frm[0]), Decimal(frm[1]), Decimal(to[0]), Decimal(to[1]), skipper,
            rk[0], rk[1], rk[2], rk[3])


def _fleet(spark):
    boats = _df(spark, "boats", [
        ("PRT", 2000, "B1", "Gull", Decimal("8.00"), "A"),
        ("PRT", 2000, "B1", "Gull", Decimal("8.00"), "A"),  # exact repeat counts once
        ("PRT", 2001, "B2", "Tern", Decimal("9.00"), "A"),
        ("ESP", 2002, "B3", "Gull", Decimal("7.00"), "B"),
    ])
    r1 = (D(2025, 1, 1), D(2025, 1, 9), "PRT", "B1")
    r2 = (D(2025, 2, 1), D(2025, 2, 9), "PRT", "B1")
    r3 = (D(2025, 3, 1), D(2025, 3, 9), "PRT", "B1")
    reservations = _df(spark, "reservations", [(*r1, "s@x"), (*r2, "s@x"), (*r3, "s@x")])
    trips = _df(spark, "trips", [_trip(r1, D(2025, 1, 2), D(2025, 1, 4)), _trip(r1, D(2025, 1, 2), D(2025, 1, 4))])
    return Booking(spark, None, boats=boats, reservations=reservations, trips=trips)


def test_boats_unused_counts_unsailed_reservations_not_boats(spark):
    db = _fleet(spark)
    got = sorted(r.name for r in analytics.boats_unused(db).collect())
    # B1: one sailed and two unsailed reservations -> two rows; B2 and B3 never reserved -> one row each
    assert got == ["Gull", "Gull", "Gull", "Tern"]
    strict = sorted((r.country, r.cni) for r in analytics.boats_unused_strict(db).collect())
    assert strict == [("ESP", "B3"), ("PRT", "B2")]
    assert sorted(r.name for r in analytics.boats_used(db).collect()) == ["Gull"]


def test_countries_most_boats_keeps_ties_and_counts_distinct_boats(spark):
    db = _fleet(spark)
    assert [r.country for r in analytics.countries_most_boats(db).collect()] == ["PRT"]
    empty = Booking(spark, None, boats=_df(spark, "boats", []))
    assert analytics.countries_most_boats(empty).count() == 0


def test_sailed_every_location_with_no_locations_returns_every_sailor(spark):
    sailors = _df(spark, "sailors", [("a@x", "A", "Z"), ("b@x", "B", "Y"), ("a@x", "A2", "Z")])
    locs = _df(spark, "locations", [(Decimal("1.000000"), Decimal("2.000000"), "l1", "PRT")])
    trips = _df(spark, "trips", [])
    db = Booking(spark, None, sailors=sailors, locations=locs, trips=trips)
    got = sorted(r.email for r in analytics.sailed_every_location(db, country="Nowhere").collect())
    assert got == ["a@x", "b@x"]


def test_sailed_every_location_counts_either_endpoint(spark):
    rk = (D(2025, 1, 1), D(2025, 1, 9), "PRT", "B1")
    locs = _df(spark, "locations", [
        (Decimal("1.000000"), Decimal("2.000000"), "l1", "PRT"),
        (Decimal("3.000000"), Decimal("4.000000"), "l2", "PRT"),
        (Decimal("5.000000"), Decimal("6.000000"), "l3", "ESP"),
    ])
    trips = _df(spark, "trips", [
        _trip(rk, D(2025, 1, 2), D(2025, 1, 3), "a@x", ("1.000000", "2.000000"), ("5.000000", "6.000000")),
        _trip(rk, D(2025, 1, 4), D(2025, 1, 5), "a@x", ("5.000000", "6.000000"), ("3.000000", "4.000000")),
        _trip(rk, D(2025, 1, 6), D(2025, 1, 7), "b@x", ("1.000000", "2.000000"), ("5.000000", "6.000000")),
    ])
    sailors = _df(spark, "sailors", [("a@x", "A", "Z"), ("b@x", "B", "Y")])
    db = Booking(spark, None, sailors=sailors, locations=locs, trips=trips)
    assert [r.email for r in analytics.sailed_every_location(db, country="PRT").collect()] == ["a@x"]


def test_longest_total_duration_is_a_global_maximum_with_ties(spark):
    r1 = (D(2025, 1, 1), D(2025, 1, 9), "PRT", "B1")
    r2 = (D(2025, 2, 1), D(2025, 2, 9), "PRT", "B2")
    trips = _df(spark, "trips", [
        _trip(r1, D(2025, 1, 2), D(2025, 1, 5), "a@x"),
        _trip(r1, D(2025, 1, 2), D(2025, 1, 5), "a@x"),  # exact repeat counts once
        _trip(r2, D(2025, 2, 1), D(2025, 2, 2), "b@x"),
        _trip(r2, D(2025, 2, 3), D(2025, 2, 5), "b@x"),
        _trip(r2, D(2025, 2, 6), D(2025, 2, 5), "c@x"),  # negative span
    ])
    got = sorted((r.skipper, r.total_duration) for r in analytics.longest_total_duration(
        Booking(spark, None, trips=trips)).collect())
    assert got == [("a@x", 3), ("b@x", 3)]
