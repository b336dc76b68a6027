"""Certificates over time, boats out at once, and records that mean the same."""

import datetime as dt
import itertools
from decimal import Decimal

import pytest

from bosun.model import TABLES
from bosun.plans import certificates, fleet, matching, reports, rules
from bosun.sources.tables import Booking
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "query, sql",
    [
        (certificates.certificate_in_force, certificates.CERTIFICATE_IN_FORCE_SQL),
        (certificates.certificate_renewals, certificates.CERTIFICATE_RENEWALS_SQL),
        (fleet.peak_fleet_use, fleet.PEAK_FLEET_USE_SQL),
        (reports.skipper_logbook, reports.SKIPPER_LOGBOOK_SQL),
    ],
)
def test_equals_sql_day_by_day(spark, tables_dir, query, sql):
    found = query(Booking(spark, tables_dir))
    assert_same_rows(found, tables_dir, sql)
    assert not found.isEmpty()


def test_logbook_counts_shared_days_once(spark):
    """Trips made up for the test: two at once, a repeated row, one over New Year, and one that ends before it starts."""
    day = dt.date.fromisoformat

    def trip(takeoff, arrival, cni, to_latitude=1):
        return (day(takeoff), day(arrival), "x", 0, 0, to_latitude, 0, "ana", day("2024-01-01"), day("2025-12-31"), "PT", cni)

    rows = [
        trip("2024-05-01", "2024-05-03", "a"),
        trip("2024-05-01", "2024-05-03", "a"),
        trip("2024-05-01", "2024-05-01", "b", to_latitude=0),
        trip("2024-05-03", "2024-05-04", "b"),
        trip("2024-12-30", "2025-01-02", "a"),
        trip("2025-02-02", "2025-02-01", "a"),
        trip("2025-01-02", "2025-01-02", "b"),
    ]
    rows = [tuple(Decimal(v) if isinstance(v, int) else v for v in r) for r in rows]
    trips = spark.createDataFrame(rows, TABLES["trips"].schema)
    found = {r.year: r for r in reports.skipper_logbook(Booking(spark, trips=trips)).collect()}
    assert {y: (r.skipper, r.trips, r.sea_days) for y, r in found.items()} == {2024: ("ana", 4, 8), 2025: ("ana", 1, 1)}
    assert found[2024].miles == pytest.approx(3 * found[2025].miles) and found[2025].miles == pytest.approx(60.04, abs=0.01)


@pytest.mark.parametrize("metres", [1852.0, 900_000.0])
def test_clusters_equal_a_plain_search(spark, small_dir, metres):
    """Also with a limit at which groups are long chains."""
    db = Booking(spark, small_dir)
    group = {tuple(r): {tuple(r)} for r in db.locations.select("latitude", "longitude").collect()}
    for *ends, _ in rules.check_location_spacing(db, metres).collect():
        one, other = group[tuple(ends[:2])], group[tuple(ends[2:])]
        if one is not other:
            one |= other
            group.update(dict.fromkeys(other, one))
    found = {tuple(r[:2]): tuple(r[2:]) for r in matching.location_clusters(db, metres).collect()}
    assert found == {place: (*min(members), len(members)) for place, members in group.items()}
    assert metres < 2000 or max(len(g) for g in group.values()) > 5


def distance(a, b):
    """Edit distance by the textbook."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_same_sailors_equal_all_pairs(spark):
    """Accounts made up for the test, with slips at every place of the email."""
    emails = ["ana@x.pt", "Ana@x.pt", " ana@x.pt", "na@x.pt", "aana@x.pt", "anb@x.pt", "ana@x.p", "naa@x.pt", "aná@x.pt", "b", "", "bc", "an@x.p"]
    names = [("Ana", "Sá"), ("ana ", "SÁ"), ("Ana", "Sa"), ("Anna", "Sá"), ("Ana", "Silva")]
    rows = [(e, *names[(i * 3 + k) % 5]) for i, e in enumerate(emails) for k in range(1 + i % 2)]
    sailors = spark.createDataFrame(rows + rows[:3], TABLES["sailors"].schema)
    found = {tuple(r) for r in matching.likely_same_sailors(Booking(spark, sailors=sailors)).collect()}
    expected = {}
    for a, b in itertools.permutations(set(rows), 2):
        one, other = ([x.strip(" \t\r\n").lower() for x in r] for r in (a, b))
        edits = distance(one[0], other[0]), distance(" ".join(one[1:]), " ".join(other[1:]))
        if a[0].encode() < b[0].encode() and max(edits) <= 1:
            expected[a[0], b[0]] = min(edits, expected.get((a[0], b[0]), edits))
    assert found == {(*pair, *edits) for pair, edits in expected.items()} and len(found) > 10


def test_groups_of_locations_do_not_pass_through_the_driver(spark, odd_dir):
    plan = matching.location_clusters(Booking(spark, odd_dir))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
