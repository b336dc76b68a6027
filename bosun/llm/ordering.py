"""Running totals over rows that no single task could hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bosun.sources.tables import cut_lineage


def add_running_total(rows: DataFrame, groups: Sequence[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that come earlier in ``order``.

    Rows are dealt into sorted runs by range, so a group of any size spreads
    over many tasks.  Totals are taken within each run and then raised by the
    sum of the runs before it, of which there are no more than partitions.
    The runs are stored: totals and offsets must come from the same ones.
    """
    runs = rows.repartitionByRange(*groups, *order).withColumn("_run", F.spark_partition_id())
    runs = cut_lineage(runs, "runs")
    within = Window.partitionBy("_run", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*groups, F.lit(0)).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast(rows.schema[value].dataType)
    offsets = runs.groupBy("_run", *groups).agg(F.sum(value).alias("_sum"))
    offsets = offsets.select("_run", *groups, F.coalesce(F.sum("_sum").over(before), zero).alias("_before"))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"o.{c}")) for c in ("_run", *groups)]
    totals = runs.withColumn("_within", F.coalesce(F.sum(value).over(within), zero))
    return totals.alias("r").join(offsets.alias("o"), same).select(
        *[F.col(f"r.{c}") for c in rows.columns], (F.col("_within") + F.col("_before")).alias(name)
    )
