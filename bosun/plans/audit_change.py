"""Which violations change batches cause, and which they mend.

Comparing two full audits would read every table twice for a handful of
changed rows.  So each check is run on the rows that could make its two results
differ, which are stored once and shared by the checks:

* Most checks judge a reservation, a boat or a sailor by rows with the same
  key.  They see the rows with keys that a batch touches.
* Checks for missing or too long values see the rows that have any.
* Checks of references see the rows that refer to something which the earlier
  tables lack or a batch removes; all others are in order both times.

The later tables are those rows with the batches on top.  Checks on tables that
no batch changes are not run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bosun.model import BOOKING_TABLES, REFERENCES, RK_AUTHORISATION, RK_RESERVATION, RK_TRIP, Reference
from bosun.plans.audit import suspect_rows
from bosun.plans.rules import CHECKS, check_foreign_keys
from bosun.sources.tables import Booking, apply_delta, apply_deltas, cut_lineage, write_table

BOOKINGS = {"reservations": RK_RESERVATION, "authorisations": RK_AUTHORISATION, "trips": RK_TRIP}
PEOPLE = {"sailors": ("email",), "sailor_grades": ("email",)}
CHANGED = {**BOOKINGS, **PEOPLE}

# What the rows that decide about one violation have in common.
BY_RESERVATION = {
    "check_trip_overlap", "check_skipper_authorised", "check_responsible_in_crew", "check_reservation_has_crew", "check_period_order",
    "check_distinct_endpoints", "check_trip_within_reservation", "check_expired_certificate", "check_certificate_coverage",
}
BY_SAILOR = {"check_disjoint_grades", "check_total_grades"}
BY_KEY_OF_TABLE = {"check_primary_keys", "check_row_rules"}
BY_BOAT = {"check_boat_double_booking"}
BY_ROW = {"check_not_null", "check_column_widths"}

SUMMARY = "summary"


class _Noted(Booking):
    """Booking tables that note which of them a check asks for."""

    def __getitem__(self, name: str) -> DataFrame:
        self.__dict__.setdefault("asked", set()).add(name)
        return super().__getitem__(name)


def _touched(after: Booking, tables: dict[str, tuple[str, ...]]) -> DataFrame:
    """The keys of all rows that the batches of ``after`` remove or add, named as in the first table."""
    names = next(iter(tables.values()))
    parts = [
        part.select(*key).toDF(*names)
        for name, key in tables.items()
        for change in after.changes
        for part in after.delta(change, name)
        if part is not None
    ]
    return cut_lineage(reduce(DataFrame.union, parts).distinct(), "touched")


def _narrow(db: Booking, tables: dict[str, tuple[str, ...]], keys: DataFrame) -> Booking:
    """``db`` with only the rows of ``tables`` that have one of ``keys``."""
    return db.replace(**{name: db[name].join(keys.toDF(*key), list(key), "left_semi").select(*db[name].columns) for name, key in tables.items()})


def _store(db: Booking, names: Iterable[str]) -> Booking:
    return db.replace(**{name: cut_lineage(db[name], name) for name in names})


def _lacking(before: Booking, after: Booking, ref: Reference) -> DataFrame:
    """The stored values of ``ref`` that match no row, or none that is sure to outlast the batches."""
    cols = list(ref.child_cols)
    lasting = before[ref.parent].filter(ref.parent_filter or "true")
    for change in after.changes:
        removed, _ = after.delta(change, ref.parent)
        lasting = apply_delta(lasting, removed, None)
    lasting = lasting.select(*ref.parent_cols).toDF(*cols)
    return cut_lineage(before[ref.child].select(*cols).dropna().distinct().join(lasting, cols, "left_anti"), "lacking")


Sides = tuple[DataFrame, DataFrame]


def _comparison(before: Booking, after: Booking, parallelism: int) -> Callable[[str], Sides]:
    """A function that runs a check on the rows that matter for it, of the earlier and of the later tables."""
    bookings, people = _touched(after, BOOKINGS), _touched(after, PEOPLE)

    def changed(part: Booking) -> Booking:
        """``part`` of the earlier tables with the batches on top."""
        return part.replace(**{name: apply_deltas(part[name], [after.delta(c, name) for c in after.changes]) for name in CHANGED})

    touched = _store(_narrow(_narrow(before, BOOKINGS, bookings), PEOPLE, people), CHANGED)
    touched = touched, _store(changed(touched), CHANGED)
    fleet = _narrow(before, {"reservations": ("country", "cni")}, bookings.select("country", "cni").distinct())
    fleet = _store(fleet, ["reservations"])
    suspects = suspect_rows(before, parallelism)

    references = [ref for ref in REFERENCES if CHANGED.keys() & {ref.child, ref.parent}]
    by_key = [ref for ref in references if ref.parent == "reservations"]
    others = [ref for ref in references if ref not in by_key]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        context = copy_context()
        lacking = dict(zip(others, pool.map(lambda ref: context.copy().run(_lacking, before, after, ref), others)))

    def referring(ref: Reference) -> tuple[Booking, Booking]:
        part = _narrow(before, {ref.child: ref.child_cols}, lacking[ref])
        return part, changed(part)

    def run(rule: str) -> Sides:
        if rule == "check_foreign_keys":
            parts = [[check_foreign_keys(db, by_key) for db in touched]]
            parts += [[check_foreign_keys(db, [ref]) for db in referring(ref)] for ref in others]
            return tuple(reduce(DataFrame.unionByName, side) for side in zip(*parts))
        if rule == "check_responsible_senior":
            sides = referring(next(ref for ref in others if ref.child_cols == ("responsible",)))
        elif rule in BY_RESERVATION | BY_SAILOR:
            sides = touched
        elif rule in BY_KEY_OF_TABLE:
            fixed = {name: before[name].limit(0) for name in BOOKING_TABLES if name not in CHANGED}
            sides = [db.replace(**fixed) for db in touched]
        elif rule in BY_BOAT:
            sides = fleet, changed(fleet)
        elif rule in BY_ROW:
            sides = suspects, changed(suspects)
        else:
            sides = before, after
        return tuple(CHECKS[rule](db) for db in sides)

    return run


def compare_checks(before: Booking, after: Booking, parallelism: int = 8) -> dict[str, DataFrame]:
    """For each check that the batches of ``after`` can affect, the rows it returns for only one of the two.

    ``after`` is ``before``, tables without batches, with change batches on
    top.  The column ``change`` says whether a row ``appeared`` or ``vanished``.
    """
    run, found = _comparison(before, after, parallelism), {}
    for rule, check in CHECKS.items():
        noted = _Noted(before.spark, before.tables_dir, before.changes, before.folded)
        check(noted)
        if not CHANGED.keys() & noted.asked:
            continue
        sides = [rows.withColumn("_side", F.lit(side)) for side, rows in enumerate(run(rule), 1)]
        columns = sides[0].drop("_side").columns
        merged = sides[0].unionByName(sides[1]).groupBy(*columns).agg(F.bit_or("_side").alias("_side")).filter("_side < 3")
        found[rule] = merged.select(F.when(F.col("_side") == 2, "appeared").otherwise("vanished").alias("change"), *columns)
    return found


def audit_change(before: Booking, after: Booking, out_dir: str, parallelism: int = 8) -> DataFrame:
    """Write what each check finds for only one of the two to ``out_dir/<rule>``; return the summary (rule, appeared, vanished)."""
    spark, found = before.spark, compare_checks(before, after, parallelism)
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(lambda rule: write_table(found[rule], f"{out_dir}/{rule}"), found))
    nothing = spark.createDataFrame([(rule, 0, 0) for rule in CHECKS if rule not in found], "rule string, appeared long, vanished long")
    counts = [
        spark.read.parquet(f"{out_dir}/{rule}").agg(*[F.count_if(F.col("change") == c).alias(c) for c in ("appeared", "vanished")])
        .select(F.lit(rule).alias("rule"), "appeared", "vanished")
        for rule in found
    ]
    write_table(reduce(DataFrame.union, counts, nothing), f"{out_dir}/{SUMMARY}")
    return spark.read.parquet(f"{out_dir}/{SUMMARY}")
