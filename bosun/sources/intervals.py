"""The date-interval table: every reservation period once.

Reservations refer to their period by (start_date, end_date).  The interval
table is maintained by merging: only periods it does not hold yet are
appended, so running the merge again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from bosun.sources.tables import Booking, path_exists, write_table

INTERVAL_KEY = ["start_date", "end_date"]


def reservation_periods(db: Booking) -> DataFrame:
    """Distinct (start_date, end_date) of reservations, reversed periods included."""
    return db.reservations.select(*INTERVAL_KEY).distinct()


def absent_periods(db: Booking, existing: DataFrame | None) -> DataFrame:
    """Periods of reservations that ``existing`` does not hold yet."""
    periods = reservation_periods(db)
    if existing is None:
        return periods
    return periods.join(existing.select(*INTERVAL_KEY), INTERVAL_KEY, "left_anti")


def merge_date_intervals(db: Booking, interval_path: str) -> DataFrame:
    """Append absent periods to the interval table at ``interval_path``; return the table.

    Appending only new rows makes the merge idempotent, and append never
    rewrites files another reader may be using.
    """
    spark = db.spark
    existing = spark.read.parquet(interval_path) if path_exists(spark, interval_path) else None
    write_table(absent_periods(db, existing), interval_path, mode="append")
    return spark.read.parquet(interval_path)


BUILD_DATE_INTERVALS_SQL = "SELECT DISTINCT start_date, end_date FROM reservations"
