"""One job that runs every integrity check and summarises the violations.

Checks that judge each row by itself share one read of every table: rows that
could fail any of them are stored first, and these few are then judged.
The others compare rows of one boat or of one sailor. Their tables are stored
once by boat or by sailor, and no check has to shuffle them for that again.
Each check's violating rows are written to their own folder; the summary
counts what was written (from the Parquet footers), so the numbers match the
stored findings exactly.  The checks are independent Spark jobs and run
concurrently, sharing the cluster.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bosun.model import BOOKING_TABLES, ROW_RULES, TABLES
from bosun.plans.rules import CHECK_SQL, CHECKS, width_violation
from bosun.sources.tables import Booking, cut_lineage, intermediate_tables, joins_by_stored_key, stored_by_key, write_table

SUMMARY = "summary"

# Checks whose violations are single rows, or counts of such rows.
ROW_CHECKS = (
    "check_not_null", "check_column_widths", "check_row_rules", "check_period_order", "check_distinct_endpoints",
    "check_trip_within_reservation",
)

def suspect_rows(db: Booking, parallelism: int) -> Booking:
    """The booking tables with only those rows that one of ROW_CHECKS could count, each table read once."""

    def of(name: str) -> DataFrame:
        table = TABLES[name]
        conditions = [F.col(c).isNull() for c in table.columns]
        conditions += [F.coalesce(width_violation(name, c), F.lit(False)) for c in table.widths]
        conditions += [F.coalesce(~F.expr(rule.condition), F.lit(False)) for rule in ROW_RULES if rule.table == name]
        if name == "trips":
            same = (F.col("from_latitude") == F.col("to_latitude")) & (F.col("from_longitude") == F.col("to_longitude"))
            conditions += [F.coalesce(c, F.lit(False)) for c in (same, F.col("arrival") > F.col("reservation_end_date"))]
        return cut_lineage(db[name].filter(reduce(Column.__or__, conditions)), name)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        context = copy_context()
        found = pool.map(lambda name: context.copy().run(of, name), BOOKING_TABLES)
        return Booking(db.spark, **dict(zip(BOOKING_TABLES, found)))


def audit_integrity(db: Booking, out_dir: str, parallelism: int = 8) -> DataFrame:
    """Write each check's violations to ``out_dir/<rule>`` and the summary to
    ``out_dir/summary``; return the summary (rule, violations)."""
    spark = db.spark
    with intermediate_tables(spark), joins_by_stored_key(spark):
        suspects = suspect_rows(db, parallelism)
        stored = stored_by_key(db, parallelism=parallelism)

        def run(rule: str) -> None:
            write_table(CHECKS[rule](suspects if rule in ROW_CHECKS else stored), f"{out_dir}/{rule}")

        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            list(pool.map(run, CHECKS))
    frames = [
        spark.read.parquet(f"{out_dir}/{rule}").agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
        .select(F.lit(rule).alias("rule"), "violations")
        for rule in CHECKS
    ]
    write_table(reduce(DataFrame.unionByName, frames), f"{out_dir}/{SUMMARY}")
    return spark.read.parquet(f"{out_dir}/{SUMMARY}")


AUDIT_INTEGRITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{rule}' AS rule, CAST(count(*) AS BIGINT) AS violations FROM ({sql}) q" for rule, sql in CHECK_SQL.items()
)
