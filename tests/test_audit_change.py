"""What a batch of changes breaks and mends equals the difference of two full audits."""

from bosun import jobs
from bosun.model import RK_TRIP
from bosun.plans.audit_change import compare_checks
from bosun.plans.rules import CHECKS
from bosun.sources.tables import Booking, commit_change


def test_changes_equal_the_difference_of_two_audits(spark, odd_dir, tmp_path):
    batch, out = str(tmp_path / "batch"), str(tmp_path / "audit")
    jobs.replay_change_log(spark, odd_dir, batch)
    found = {r.rule: (r.appeared, r.vanished) for r in jobs.audit_change(spark, odd_dir, out, [batch]).collect()}
    folded = str(tmp_path / "folded")
    jobs.compact_changes(spark, odd_dir, folded, [batch])
    expected = {}
    for rule, check in CHECKS.items():
        before, after = (set(map(tuple, check(db).collect())) for db in (Booking(spark, odd_dir), Booking(spark, odd_dir, folded=folded)))
        expected[rule] = (len(after - before), len(before - after))
    assert found == expected
    assert sum(a > 0 for a, _ in found.values()) > 3 and sum(v > 0 for _, v in found.values()) > 3


def test_checks_read_only_stored_rows_that_matter(spark, odd_dir, tmp_path):
    before, batch = Booking(spark, odd_dir), str(tmp_path / "batch")
    removed = {"trips": before.trips.select(*RK_TRIP, "takeoff").limit(3), "sailors": before.sailors.select("email").limit(1)}
    commit_change(removed, {}, batch)
    found = compare_checks(before, Booking(spark, odd_dir, [batch]))
    for rule in ("check_trip_overlap", "check_primary_keys", "check_not_null", "check_total_grades"):
        assert not [file for file in found[rule].inputFiles() if odd_dir in file], rule
