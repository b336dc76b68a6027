"""Job entry points: one function per query, taking (spark, tables_dir).

``tables_dir`` is a folder holding the booking tables as ``<name>.parquet`` (or plain ``<name>`` folders).
Each job reads what it needs with the declared schemas, builds the query and
returns a lazy DataFrame.  Jobs whose work includes writing tables write
them into a fresh folder under the session's shared folder
(``spark.checkpoint.dir``) and return a DataFrame read back from what they
wrote, so the returned rows are exactly the ones stored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bosun.plans import (
    analytics,
    audit,
    certificates,
    changes,
    fleet,
    listings,
    matching,
    replay,
    reports,
    requests,
    routes,
    rules,
    view,
)
from bosun.plans import audit_change as changed_audit
from bosun.sources import compaction, consistency, intervals, loading
from bosun.sources.tables import (
    Booking,
    commit_change,
    intermediate_tables,
    joins_by_stored_key,
    new_run_dir,
    stored_by_key,
    table_path,
    write_table,
)
from bosun.streaming import trip_checks


def _db(spark: SparkSession, tables_dir: str) -> Booking:
    return Booking(spark, tables_dir)


# Analytical queries


def boats_used(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.boats_used(_db(spark, tables_dir))


def boats_unused(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.boats_unused(_db(spark, tables_dir))


def boats_unused_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.boats_unused_strict(_db(spark, tables_dir))


def boats_by_responsible(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.boats_by_responsible(_db(spark, tables_dir))


def uncertified_skippers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.uncertified_skippers(_db(spark, tables_dir))


def countries_most_boats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.countries_most_boats(_db(spark, tables_dir))


def multi_certified_sailors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.multi_certified_sailors(_db(spark, tables_dir))


def sailed_every_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.sailed_every_location(_db(spark, tables_dir))


def most_skipped_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.most_skipped_trips(_db(spark, tables_dir))


def longest_total_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.longest_total_duration(_db(spark, tables_dir))


def trip_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return view.trip_info(_db(spark, tables_dir))


def country_trip_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return view.country_trip_flows(_db(spark, tables_dir))


# Listings and reports


def list_sailors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.list_sailors(_db(spark, tables_dir))


def list_boats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.list_boats(_db(spark, tables_dir))


def list_seniors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.list_seniors(_db(spark, tables_dir))


def list_reservations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.list_reservations(_db(spark, tables_dir))


def list_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.list_locations(_db(spark, tables_dir))


def list_crew(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.list_crew(_db(spark, tables_dir))


def reservation_responsible(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.reservation_responsible(_db(spark, tables_dir))


def candidate_sailors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.candidate_sailors(_db(spark, tables_dir))


def crew_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.crew_size(_db(spark, tables_dir))


def eligible_skippers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.eligible_skippers(_db(spark, tables_dir))


def list_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.list_trips(_db(spark, tables_dir))


def is_authorised(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.is_authorised(_db(spark, tables_dir))


def latest_reservation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.latest_reservation(_db(spark, tables_dir))


def boat_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.boat_utilisation(_db(spark, tables_dir))


def sailor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sailor_summary(_db(spark, tables_dir))


def reservation_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reservation_overview(_db(spark, tables_dir))


# Integrity checks


def _check(name: str, spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.CHECKS[name](_db(spark, tables_dir))


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _check("check_primary_keys", spark, tables_dir)


def check_unique_iso_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _check("check_unique_iso_codes", spark, tables_dir)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _check("check_not_null", spark, tables_dir)


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _check("check_foreign_keys", spark, tables_dir)


def check_row_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _check("check_row_rules", spark, tables_dir)


def check_column_widths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _check("check_column_widths", spark, tables_dir)


def check_disjoint_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _check("check_disjoint_grades", spark, tables_dir)


def check_total_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _check("check_total_grades", spark, tables_dir)


def check_trip_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _check("check_trip_overlap", spark, tables_dir)


def check_skipper_authorised(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _check("check_skipper_authorised", spark, tables_dir)


def check_responsible_in_crew(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _check("check_responsible_in_crew", spark, tables_dir)


def check_reservation_has_crew(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _check("check_reservation_has_crew", spark, tables_dir)


def check_period_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _check("check_period_order", spark, tables_dir)


def check_distinct_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _check("check_distinct_endpoints", spark, tables_dir)


def check_boat_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _check("check_boat_length", spark, tables_dir)


def check_country_has_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _check("check_country_has_location", spark, tables_dir)


def check_responsible_senior(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _check("check_responsible_senior", spark, tables_dir)


def check_location_spacing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _check("check_location_spacing", spark, tables_dir)


def check_expired_certificate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _check("check_expired_certificate", spark, tables_dir)


def check_boat_double_booking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _check("check_boat_double_booking", spark, tables_dir)


def check_certificate_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _check("check_certificate_coverage", spark, tables_dir)


def check_trip_within_reservation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _check("check_trip_within_reservation", spark, tables_dir)


def check_certificate_has_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _check("check_certificate_has_scope", spark, tables_dir)


def scope_length_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.scope_length_mismatches(_db(spark, tables_dir))


def check_certificate_issue_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.check_certificate_issue_order(_db(spark, tables_dir))


def boat_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.boat_occupancy(_db(spark, tables_dir))


def boat_free_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.boat_free_periods(_db(spark, tables_dir))


def reservation_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reservation_readiness(_db(spark, tables_dir))


def late_change_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.late_change_requests(_db(spark, tables_dir))


def route_clearance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.route_clearance(_db(spark, tables_dir))


def audit_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.audit_routes(_db(spark, tables_dir))


def certificate_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    return certificates.certificate_in_force(_db(spark, tables_dir))


def certificate_renewals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return certificates.certificate_renewals(_db(spark, tables_dir))


def skipper_logbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.skipper_logbook(_db(spark, tables_dir))


def peak_fleet_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.peak_fleet_use(_db(spark, tables_dir))


def location_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.location_clusters(_db(spark, tables_dir))


def likely_same_sailors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.likely_same_sailors(_db(spark, tables_dir))


def audit_integrity(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every check's violations written under ``out_dir`` (a fresh folder by default); the summary."""
    return audit.audit_integrity(_db(spark, tables_dir), out_dir or new_run_dir(spark, "audit_integrity"))


# Loading and the interval table


def load_booking_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed tables and quarantines written under ``out_dir`` (a fresh folder by default); the summary."""
    return loading.load_tables(_db(spark, tables_dir), out_dir or new_run_dir(spark, "load_booking_tables"))


def build_consistent_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tables that satisfy every declared rule written under ``out_dir`` (a fresh folder by default); the summary."""
    return consistency.build_tables(_db(spark, tables_dir), out_dir or new_run_dir(spark, "build_consistent_tables"))


def build_date_intervals(spark: SparkSession, tables_dir: str, interval_path: str | None = None) -> DataFrame:
    """Merge reservation periods into the interval table at ``interval_path`` (new by default)."""
    path = interval_path or table_path(new_run_dir(spark, "build_date_intervals"), "date_interval")
    return intervals.merge_date_intervals(_db(spark, tables_dir), path)


# Change requests


def validate_change_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each request's first problem; requests with one are written to a quarantine folder."""
    checked = requests.validate_change_requests(_db(spark, tables_dir))
    run = out_dir or new_run_dir(spark, "validate_change_requests")
    write_table(checked, f"{run}/checked")
    stored = spark.read.parquet(f"{run}/checked")
    write_table(stored.filter(F.col("problem").isNotNull()), f"{run}/quarantine")
    return stored


def apply_change(
    spark: SparkSession, tables_dir: str, name: str, out_dir: str | None = None, changes_before: Sequence[str] = ()
) -> DataFrame:
    """Decide a batch of requests, write and commit what it changes, return the outcomes.

    The decisions are written first and the changes are derived from the
    written decisions, so outcomes and tables always agree and nothing is
    computed twice.  The stored tables stay as they are: the batch becomes a
    folder of added rows and removed keys, which ``Booking`` applies when
    ``changes`` names it.  ``changes_before`` are the batches this one builds on.
    """
    run = out_dir or new_run_dir(spark, name)
    decided = _store_change(Booking(spark, tables_dir, changes_before), changes.CHANGES[name], run)
    return decided.select("request_id", "status", "reason")


def _store_change(db: Booking, build: Callable[[Booking], changes.Change], run: str) -> DataFrame:
    with intermediate_tables(db.spark):
        change = build(db)
        write_table(change.decided, f"{run}/decided")
        decided = db.spark.read.parquet(f"{run}/decided")
        commit_change(change.removed(decided), change.added(decided), run)
    return decided


def replay_change_log(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, changes_before: Sequence[str] = ()
) -> DataFrame:
    """Apply the requests of all pages in order and commit what they change as one batch; return the outcomes."""
    run = out_dir or new_run_dir(spark, "replay_change_log")
    decided = _store_change(Booking(spark, tables_dir, changes_before), replay.replay_change_log, run)
    return decided.select("request_id", "page", "action", "status", "reason")


def compact_changes(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, batches: Sequence[str] | None = None
) -> DataFrame:
    """Fold change batches into new tables under ``out_dir``; return how many rows each table lost and gained.

    Without ``batches``, the form log is replayed into one first.  Read the
    result with ``Booking(spark, tables_dir, folded=out_dir)``.
    """
    run = out_dir or new_run_dir(spark, "compact_changes")
    with intermediate_tables(spark), joins_by_stored_key(spark):
        before = stored_by_key(Booking(spark, tables_dir), ["boats", *compaction.CHANGED])
        if batches is None:
            batches = [new_run_dir(spark, "replay_change_log")]
            _store_change(before, replay.replay_change_log, batches[0])
        compaction.fold_changes(before, batches, run)
        write_table(compaction.compare_tables(before, batches), f"{run}/summary")
    return spark.read.parquet(f"{run}/summary")


def audit_change(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, batches: Sequence[str] | None = None
) -> DataFrame:
    """Per check, how many violations change batches cause and mend; the rows are written under ``out_dir``.

    Without ``batches``, the form log is replayed into one first.
    """
    run = out_dir or new_run_dir(spark, "audit_change")
    if batches is None:
        batches = [new_run_dir(spark, "replay_change_log")]
        replay_change_log(spark, tables_dir, batches[0])
    with intermediate_tables(spark):
        return changed_audit.audit_change(Booking(spark, tables_dir), Booking(spark, tables_dir, batches), run)


def create_sailors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apply_change(spark, tables_dir, "create_sailors")


def delete_sailors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apply_change(spark, tables_dir, "delete_sailors")


def create_reservations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apply_change(spark, tables_dir, "create_reservations")


def delete_reservations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apply_change(spark, tables_dir, "delete_reservations")


def authorise_sailors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apply_change(spark, tables_dir, "authorise_sailors")


def deauthorise_sailors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apply_change(spark, tables_dir, "deauthorise_sailors")


def register_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apply_change(spark, tables_dir, "register_trips")


def delete_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apply_change(spark, tables_dir, "delete_trips")


# Streaming


# Upper bound on new trip files per micro-batch, so a large backlog is
# processed in bounded batches rather than one.
STREAM_FILES_PER_BATCH = 1000


def stream_trip_checks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the streaming trip checks over the trips table until caught up; return the findings.

    Re-running with the same ``out_dir`` resumes from its checkpoint.
    """
    run = out_dir or new_run_dir(spark, "stream_trip_checks")
    query = trip_checks.start_trip_checks(
        spark, _db(spark, tables_dir).path_of("trips"), f"{run}/findings", f"{run}/checkpoint",
        files_per_batch=STREAM_FILES_PER_BATCH,
    )
    query.awaitTermination()
    return trip_checks.read_findings(spark, f"{run}/findings")


def stream_trip_overlaps(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stream of overlapping trips over the trips table until caught up; return the pairs.

    Re-running with the same ``out_dir`` resumes from its checkpoint.
    """
    run = out_dir or new_run_dir(spark, "stream_trip_overlaps")
    query = trip_checks.start_trip_overlaps(
        spark, _db(spark, tables_dir).path_of("trips"), f"{run}/pairs", f"{run}/checkpoint",
        files_per_batch=STREAM_FILES_PER_BATCH,
    )
    query.awaitTermination()
    return trip_checks.read_overlaps(spark, f"{run}/pairs")
