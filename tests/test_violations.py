"""Every check reports a violation put into a season that breaks no other rule, and every listing its rows.

All expected rows are worked out by hand.  Sailors, boats and places are made
up for the test.
"""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from bosun.model import TABLES
from bosun.plans import rules
from tests.test_scenario import B1, L1, L2, D, season

NEW = (D(2025, 11, 1), D(2025, 11, 5), "Portugal", "b1")
REVERSED = (D(2025, 3, 9), D(2025, 3, 1), "Portugal", "b1")
NEXT_YEAR = (D(2026, 2, 1), D(2026, 2, 5), "Portugal", "b1")
CONSTANTA = ("44.000000", "29.000000")


def boat(cni="b9", flag="Portugal", year=2000, name="B9", length="8.00", kind="A"):
    return (flag, year, cni, name, Decimal(length), kind)


def trip(rk, first, last, skipper="s4", start=L1, end=L2):
    takeoff, arrival = (rk[0] + dt.timedelta(days) for days in (first, last))
    return (takeoff, arrival, "policy", *map(Decimal, start + end), skipper, *rk)


def plus(db, rows):
    """``db`` with more rows in some tables."""
    more = {name: db.spark.createDataFrame(new, TABLES[name].schema) for name, new in rows.items()}
    return db.replace(**{name: db[name].union(new) for name, new in more.items()})


CASES = [
    ("check_primary_keys", {"sailors": [("s1", "Other", "Name")]}, [("sailors", "s1", 2)]),
    ("check_unique_iso_codes", {"countries": [("Port Royal", "POR", "x.png")]}, [("POR", 2)]),
    ("check_not_null", {"boats": [boat(year=None)]}, [("boats", "year", 1)]),
    (
        "check_foreign_keys",
        {"authorisations": [(*B1, "nobody")], "locations": [(Decimal(10), Decimal(10), "x", "Nowhere")], "boats": [boat(kind="Z")]},
        [("authorisations.sailor", "nobody", 1), ("boats.boat_class", "Z", 1), ("locations.country_name", "Nowhere", 1)],
    ),
    (
        "check_row_rules",
        {"boats": [boat(year=1850, length="0.00")], "reservations": [(*REVERSED, "s4")]},
        [("boat_length", "Portugal|b9", 1), ("boat_year", "Portugal|b9", 1), ("reservation_period", "2025-03-09|2025-03-01|Portugal|b1", 1)],
    ),
    ("check_column_widths", {"boats": [boat(name="B" * 30), boat("b8", name="B" * 31)]}, [("boats", "name", 1)]),
    ("check_disjoint_grades", {"sailor_grades": [("s1", "junior")]}, [("s1",)]),
    ("check_total_grades", {"sailors": [("s9", "S9", "New")]}, [("s9",)]),
    ("check_skipper_authorised", {"trips": [trip(B1, 3, 4, "s1")]}, [(*B1, D(2025, 6, 4), "s1")]),
    ("check_responsible_in_crew", {"reservations": [(*NEW, "s1")], "authorisations": [(*NEW, "s2")]}, [(*NEW, "s1")]),
    ("check_reservation_has_crew", {"reservations": [(*NEW, "s1")]}, [NEW]),
    (
        "check_period_order",
        {"reservations": [(*REVERSED, "s4")], "trips": [trip(B1, 4, 3)]},
        [("reservations", *REVERSED, None, None), ("trips", *B1, D(2025, 6, 5), D(2025, 6, 4))],
    ),
    ("check_distinct_endpoints", {"trips": [trip(B1, 3, 4, end=L1)]}, [(*B1, D(2025, 6, 4))]),
    ("check_boat_length", {"boats": [boat(length="10.01"), boat("b8", length="10.00")]}, [("Portugal", "b9", "A", Decimal("10.01"), Decimal("10.00"))]),
    ("check_country_has_location", {"boats": [boat(flag="Norway")]}, [("Norway",)]),
    ("check_responsible_senior", {"reservations": [(*NEW, "s3")]}, [(*NEW, "s3")]),
    (
        "check_expired_certificate",
        {"trips": [trip(NEXT_YEAR, 0, 1), trip(NEXT_YEAR, 2, 3, "s1")]},  # s1 never held one for this class
        [(*NEXT_YEAR, D(2026, 2, 1), D(2026, 2, 2), "s4", "A", dt.datetime(2026, 1, 1))],
    ),
    ("check_certificate_coverage", {"trips": [trip(B1, 3, 4, end=CONSTANTA)]}, [(*B1, D(2025, 6, 4), D(2025, 6, 5), "s4", "Romania")]),
    ("check_trip_within_reservation", {"trips": [trip(B1, 3, 5), trip(B1, 3, 4)]}, [(*B1, D(2025, 6, 4), D(2025, 6, 6))]),
    ("check_certificate_has_scope", {"certificates": [(dt.datetime(2025, 2, 1), dt.datetime(2026, 1, 1), "s3", "A")]}, [("s3", dt.datetime(2025, 2, 1))]),
]


@pytest.mark.parametrize("name, rows, expected", CASES, ids=[name for name, *_ in CASES])
def test_violation_is_reported(season, name, rows, expected):
    before, after = (Counter(map(tuple, rules.CHECKS[name](db).collect())) for db in (season, plus(season, rows)))
    assert after - before == Counter(expected) and not before - after


def listed(df):
    return [tuple(r) for r in df.collect()]
