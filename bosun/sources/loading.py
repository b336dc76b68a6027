"""Typed loading of the raw booking tables with a quarantine.

Every column of the booking tables is required, and string columns have
declared widths.  A row that breaks either rule goes to a quarantine folder
of its table, tagged with the first rule it broke; the other rows are
written as the typed table, with the input's column names and types.
Repeated rows and broken references are kept: the integrity checks report
them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bosun.model import BOOKING_TABLES, TABLES
from bosun.sources.tables import Booking, table_path, write_table

BROKEN_RULE = "broken_rule"


def broken_rule(name: str) -> Column:
    """The first column rule a row of table ``name`` breaks, or NULL.

    Rules are checked column by column in declared order: a NULL value
    (``<column> is null``), then a string longer than its width
    (``<column> longer than <width>``).
    """
    table = TABLES[name]
    expr = None
    for f in table.schema.fields:
        checks = [(F.col(f.name).isNull(), f"{f.name} is null")]
        width = table.widths.get(f.name)
        if width is not None:
            checks.append((F.char_length(F.col(f.name)) > width, f"{f.name} longer than {width}"))
        for cond, label in checks:
            expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def load_tables(db: Booking, out_dir: str, tables: list[str] | None = None, parallelism: int = 8) -> DataFrame:
    """Write typed tables and quarantines under ``out_dir``; return the per-table summary.

    ``out_dir/tables/<name>.parquet`` holds the passing rows and
    ``out_dir/quarantine/<name>.parquet`` the failing ones.  Each output reads
    its input anew, which needs no copy of the table in between; the tables
    are written concurrently (independent Spark jobs sharing the cluster).  The
    summary counts what was written, from the Parquet footers: rows_read is
    written plus quarantined, as the two filters are exact complements.
    """
    spark = db.spark
    names = list(tables or BOOKING_TABLES)

    def load(name: str) -> None:
        flagged = db[name].withColumn(BROKEN_RULE, broken_rule(name))
        write_table(flagged.filter(F.col(BROKEN_RULE).isNull()).drop(BROKEN_RULE), table_path(f"{out_dir}/tables", name))
        write_table(flagged.filter(F.col(BROKEN_RULE).isNotNull()), table_path(f"{out_dir}/quarantine", name))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(load, names))
    return summary(spark, out_dir, names)


def summary(spark: SparkSession, out_dir: str, names: list[str]) -> DataFrame:
    frames = []
    for name in names:
        written = spark.read.parquet(table_path(f"{out_dir}/tables", name)).agg(F.count(F.lit(1)).alias("w"))
        quarantined = spark.read.parquet(table_path(f"{out_dir}/quarantine", name)).agg(F.count(F.lit(1)).alias("q"))
        frames.append(
            written.crossJoin(quarantined).select(
                F.lit(name).alias("table_name"),
                (F.col("w") + F.col("q")).alias("rows_read"),
                F.col("q").alias("rows_quarantined"),
                F.col("w").alias("rows_written"),
            )
        )
    return reduce(DataFrame.unionByName, frames)


def _summary_sql() -> str:
    parts = []
    for name in BOOKING_TABLES:
        table = TABLES[name]
        conds = [f"{f.name} IS NULL" for f in table.schema.fields]
        conds += [f"length({c}) > {w}" for c, w in table.widths.items()]
        bad = " OR ".join(conds)
        parts.append(
            f"SELECT '{name}' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE {bad}) AS rows_quarantined, "
            f"count(*) FILTER (WHERE NOT ({bad})) AS rows_written FROM {name}"
        )
    return "\nUNION ALL\n".join(parts)


LOAD_BOOKING_TABLES_SQL = _summary_sql()
