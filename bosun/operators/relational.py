"""Relational operators that Spark has no single built-in for.

Each is a composition of DataFrame operations, so Catalyst plans it with the
rest of the query.  None collects data to the driver, and none pairs all
rows of a group with each other: interval overlaps are found with an
equi-join on key and date range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lengths of the date ranges in which spans and points meet: a month, a few
# years, and everything.
RANGE_DAYS = (32, 1024, 1 << 23)


def argmax_groups(df: DataFrame, measure: str) -> DataFrame:
    """Rows of ``df`` whose ``measure`` equals its maximum; all ties kept.

    The maximum is a one-row aggregate, joined back by equality, so the plan
    is a partial aggregate plus a broadcast hash join against one row.  An
    empty input gives no rows.
    """
    top = df.agg(F.max(measure).alias("_top"))
    return df.join(F.broadcast(top), F.col(measure) == F.col("_top")).drop("_top")


def divide(
    pairs: DataFrame,
    required: DataFrame,
    subject: str,
    items: Sequence[str],
    subjects: DataFrame,
) -> DataFrame:
    """Relational division by counting.

    Returns the distinct ``subject`` values of ``subjects`` that are paired in
    ``pairs`` with every distinct item of ``required``.  With no required
    items every subject qualifies.
    """
    items = list(items)
    need = required.select(*items).distinct()
    total = need.agg(F.count(F.lit(1)).alias("_total"))
    covered = (
        pairs.select(subject, *items)
        .join(need, items, "left_semi")
        .distinct()
        .groupBy(subject)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        subjects.select(subject)
        .distinct()
        .join(covered, subject, "left")
        .crossJoin(F.broadcast(total))
        .filter(F.coalesce(F.col("_n"), F.lit(0)) == F.col("_total"))
        .select(subject)
    )


def span_point_join(
    spans: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    lo: Column,
    hi: Column,
    point: str,
) -> DataFrame:
    """Join each point to the spans of equal ``keys`` that contain its date.

    A span covers the days ``lo`` to ``hi`` inclusive; a point matches when
    its ``point`` date is one of them.  Dates are divided into ranges of three
    lengths (RANGE_DAYS).  A span takes part in the shortest that is not
    shorter than itself, so it lies in at most two of them however long it
    is, and a point in one of each length.  They are equi-joined on keys and
    range and the dates compared exactly.  Apart from ``keys`` the two sides
    must not share column names.
    """
    keys = list(keys)
    days = F.unix_date(hi) - F.unix_date(lo)
    length = F.when(days < RANGE_DAYS[0], RANGE_DAYS[0]).when(days < RANGE_DAYS[1], RANGE_DAYS[1]).otherwise(RANGE_DAYS[2])
    ranged = (
        spans.withColumns({"_lo": F.unix_date(lo), "_hi": F.unix_date(hi), "_length": length})
        .filter("_lo <= _hi")
        .withColumn("_range", F.explode(F.expr("sequence(floor(_lo / _length), floor(_hi / _length))")))
    )
    placed = points.withColumn("_length", F.explode(F.array(*map(F.lit, RANGE_DAYS)))).withColumn(
        "_range", F.floor(F.unix_date(point) / F.col("_length"))
    )
    day = F.unix_date(point)
    return (
        ranged.join(placed, [*keys, "_length", "_range"])
        .filter((F.col("_lo") <= day) & (day <= F.col("_hi")))
        .drop("_lo", "_hi", "_length", "_range")
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order: str, name: str = "_first") -> DataFrame:
    """The smallest ``order`` per key, one row per key.

    Used to find the request that wins a key inside a batch; the aggregate
    combines map-side, so a key with very many requests costs no more than
    one partial aggregate per task.
    """
    return df.groupBy(*keys).agg(F.min(order).alias(name))


def absent_rows(table: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose key ``table`` does not hold yet, one per key."""
    keys = list(keys)
    return rows.select(*table.columns).dropDuplicates(keys).join(table.select(*keys), keys, "left_anti")


def insert_if_absent(table: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``table`` plus the rows whose key it does not hold yet (first copy only).

    Running it twice with the same rows gives the same table.
    """
    return table.unionByName(absent_rows(table, rows, keys))


def flag_match(df: DataFrame, other: DataFrame, on: Sequence[tuple[str, str]], name: str) -> DataFrame:
    """Add boolean ``name``: whether some row of ``other`` matches on the column pairs.

    ``on`` pairs a column of ``df`` with one of ``other``.  ``other`` is first
    reduced to the keys that ``df`` asks for, which Spark does without a
    shuffle when ``df`` is small, and to one row per key, so the left join
    never repeats rows.  Missing strings in ``df`` match nothing; for the join
    each gets a value of its own, so that they do not all meet in one task.
    """
    keys = [f"_k{i}" for i in range(len(on))]
    marker = other.select(*[F.col(o).alias(k) for (_, o), k in zip(on, keys)])
    asked = df.select(*[F.col(d).alias(k) for (d, _), k in zip(on, keys)]).dropna().distinct()
    marker = marker.join(asked, keys, "left_semi").distinct().withColumn(name, F.lit(True))
    nothing = F.concat(F.lit("\0"), F.xxhash64(*df.columns).cast("string"))
    texts = {c for c, kind in df.dtypes if kind == "string"}
    cond = [(F.coalesce(F.col(d), nothing) if d in texts else F.col(d)) == F.col(k) for (d, _), k in zip(on, keys)]
    joined = df.join(marker, cond, "left").drop(*keys)
    return joined.withColumn(name, F.coalesce(F.col(name), F.lit(False)))
