"""Folding of change batches into the booking tables, so that reads need no history."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bosun.model import TABLES
from bosun.sources.tables import Booking, Delta, apply_deltas, commit_tables, cut_lineage, table_path

# The tables that form requests change, besides the periods of reservations.
CHANGED = ("sailors", "sailor_grades", "reservations", "authorisations", "trips")


def fold_changes(before: Booking, batches: Sequence[str], out_dir: str) -> None:
    """Write the tables of ``before`` with the change ``batches`` applied to ``out_dir``.

    Only tables that batches can change are written, and the folder counts
    only once all of them are.  The batches and the old tables stay as they
    are, for readers that still use them.
    """
    after = Booking(before.spark, before.tables_dir, batches)
    after = after.replace(**{name: apply_deltas(before[name], _deltas(after, name)) for name in CHANGED})
    commit_tables([(table_path(out_dir, name), after[name]) for name in [*CHANGED, "date_interval"]], out_dir)


def _deltas(db: Booking, name: str) -> list[Delta]:
    return [db.delta(change, name) for change in db.changes]


def _touched_rows(table: DataFrame, key: Sequence[str], deltas: Sequence[Delta]) -> DataFrame:
    """The rows of ``table`` that ``deltas`` could remove or add again, and those without a full ``key``; some repeat."""
    asked: dict[tuple[str, ...], list[DataFrame]] = {}
    for removed, added in deltas:
        for rows in (removed, None if added is None else added.select(*key)):
            if rows is not None:
                asked.setdefault(tuple(sorted(rows.columns)), []).append(rows)
    found = [table.filter(reduce(Column.__or__, [F.col(c).isNull() for c in key]))]
    found += [table.join(reduce(DataFrame.unionByName, rows), list(columns), "left_semi") for columns, rows in asked.items()]
    return reduce(DataFrame.unionByName, found)


def compare_tables(before: Booking, batches: Sequence[str]) -> DataFrame:
    """How many distinct rows each table has, loses and gains by ``batches``, and has then.

    (table_name, rows_before, rows_removed, rows_added, rows_after).  Rows
    that no batch touches are the same before and after, so only the others
    are compared.
    """
    changes = Booking(before.spark, before.tables_dir, batches)
    counts = []
    for name in CHANGED:
        deltas = _deltas(changes, name)
        touched = cut_lineage(_touched_rows(before[name], TABLES[name].key, deltas), name)
        old, new = (rows.withColumn("_side", F.lit(side)) for rows, side in ((touched, 1), (apply_deltas(touched, deltas), 2)))
        sides = old.unionByName(new).groupBy(*touched.columns).agg(F.bit_or("_side").alias("_side"))
        changed = sides.agg(F.count_if(F.col("_side") == 1).alias("rows_removed"), F.count_if(F.col("_side") == 2).alias("rows_added"))
        whole = before[name].distinct().agg(F.count(F.lit(1)).alias("rows_before"))
        counts.append(
            whole.crossJoin(changed).select(
                F.lit(name).alias("table_name"), "rows_before", "rows_removed", "rows_added",
                (F.col("rows_before") - F.col("rows_removed") + F.col("rows_added")).alias("rows_after"),
            )
        )
    return reduce(DataFrame.unionByName, counts)
