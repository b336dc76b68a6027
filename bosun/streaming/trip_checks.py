"""Rules checked on a stream of arriving trips.

New trip files are read with Structured Streaming; every trip that breaks a
single-row rule produces one finding per rule.  The findings go to an append-only
Parquet table whose commit log, together with the query checkpoint, makes
the sink exactly-once: a stopped query resumes where it left off, without
losing or repeating rows.  These rules look at one row at a time, so their
stream keeps no state, and the result does not depend on how rows are split
into micro-batches; repeated trips are collapsed when the findings are read.
Overlapping trips are found by a second stream, which remembers what arrived.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bosun.model import RK_TRIP, TABLES
from bosun.sources.tables import is_dir

# The helpers that meet trips travel to the executors by value, which need no copy of this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FINDING_SCHEMA = (
    "rule string, reservation_start_date date, reservation_end_date date, boat_country string, cni string, "
    "takeoff date, arrival date"
)


def trip_rules() -> list[tuple[str, Column]]:
    """(rule, condition) pairs for a single trip row."""
    return [
        ("period_order", F.col("takeoff") > F.col("arrival")),
        (
            "same_endpoints",
            (F.col("from_latitude") == F.col("to_latitude")) & (F.col("from_longitude") == F.col("to_longitude")),
        ),
        ("before_reservation", F.col("takeoff") < F.col("reservation_start_date")),
        ("after_reservation", F.col("arrival") > F.col("reservation_end_date")),
    ]


def findings(trips: DataFrame) -> DataFrame:
    """One row per (rule, trip) the trip breaks; works on batch and streaming input."""
    labels = F.filter(
        F.array(*[F.when(cond, F.lit(rule)) for rule, cond in trip_rules()]), lambda x: x.isNotNull()
    )
    return trips.select(F.explode(labels).alias("rule"), *RK_TRIP, "takeoff", "arrival")


def start_trip_checks(
    spark: SparkSession,
    trips_path: str,
    out_path: str,
    checkpoint_path: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start the streaming query; returns the ``StreamingQuery``.

    ``trips_path`` is the trips table (a Parquet file or folder new files
    arrive in).  With ``available_now`` the query processes what is there in
    one or more micro-batches and stops; otherwise it keeps running.
    """
    trips = read_trips(spark, trips_path, files_per_batch)
    return _write(findings(trips), out_path, checkpoint_path, available_now)


def read_trips(spark: SparkSession, trips_path: str, files_per_batch: int | None = None) -> DataFrame:
    """The trips table as a stream of the files that arrive in it."""
    reader = spark.readStream.schema(TABLES["trips"].schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = trips_path.rstrip("/")
    if not is_dir(spark, source):
        # A table stored as one file: watch its folder for that file name.
        folder, name = source.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        source = folder
    return reader.parquet(source)


def _write(rows: DataFrame, out_path: str, checkpoint_path: str, available_now: bool):
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_findings(spark: SparkSession, out_path: str) -> DataFrame:
    """The committed findings, one row per rule and distinct trip."""
    return spark.read.schema(FINDING_SCHEMA).parquet(out_path).distinct()


OVERLAP_SCHEMA = (
    "reservation_start_date date, reservation_end_date date, boat_country string, cni string, "
    "takeoff_a date, arrival_a date, takeoff_b date, arrival_b date"
)

# What is remembered of a trip, besides its boat, in days since 1970; and how many milliseconds they have.
TRIP_DAYS = ["reservation_start_date", "reservation_end_date", "takeoff", "arrival"]
DAY_MS = 86_400_000


def overlapping(trips: np.ndarray, is_new: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (a, b) of places in ``trips`` whose trips overlap within a reservation, at least one of them new, in blocks.

    ``trips`` are distinct rows of a boat's number and TRIP_DAYS in ascending
    order, so the trips that leave while another is under way stand together.
    """
    next_one = np.any(trips[1:, :3] != trips[:-1, :3], axis=1)
    reservation = np.concatenate([[0], np.cumsum(next_one)]) << 33
    takeoff, arrival = (reservation + trips[:, i].astype("int64") + (1 << 31) for i in (3, 4))
    first, end = np.searchsorted(takeoff, takeoff, "right"), np.searchsorted(takeoff, arrival, "left")
    counts = np.maximum(end - first, 0)
    for block in range(0, len(trips), 10_000):
        n = counts[block : block + 10_000]
        a = np.repeat(np.arange(block, block + len(n)), n)
        b = np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n) + first[a]
        found = is_new[a] | is_new[b]
        if found.any():
            yield a[found], b[found]


def meet_trips(key: tuple, arrived: Iterable[pd.DataFrame], state, forgets: bool) -> Iterator[pd.DataFrame]:
    """The pairs that arrived trips form with each other and with those in ``state``, which they join."""
    boats, stored = state.get if state.exists else ([], b"")
    boats, trips = np.array(boats, "object"), np.frombuffer(stored, "int32").reshape(-1, 5)
    is_new = np.zeros(len(trips), "bool")
    for part in arrived:
        numbers, names = pd.factorize(np.concatenate([boats, part["cni"].to_numpy("object")]))
        rows = np.column_stack([numbers[len(boats) :], *[part[c].to_numpy() for c in TRIP_DAYS]]).astype("int32")
        boats, trips, is_new = names, np.concatenate([trips, rows]), np.concatenate([is_new, np.ones(len(rows), "bool")])
        order = np.lexsort(trips.T[::-1])  # of equal trips, the one that came first
        trips, is_new = trips[order], is_new[order]
        distinct = np.concatenate([[True], np.any(trips[1:] != trips[:-1], axis=1)])[: len(trips)]
        trips, is_new = trips[distinct], is_new[distinct]
    for a, b in overlapping(trips, is_new) if is_new.any() else ():
        start, end, takeoff, arrival = trips[a, 1:].T
        yield pd.DataFrame({
            "reservation_start_date": start, "reservation_end_date": end, "boat_country": key[0], "cni": boats[trips[a, 0]],
            "takeoff_a": takeoff, "arrival_a": arrival, "takeoff_b": trips[b, 3], "arrival_b": trips[b, 4],
        })
    if forgets:
        ends = (trips[:, 2].astype("int64") + 1) * DAY_MS
        trips = trips[ends > state.getCurrentWatermarkMs()]
    if len(trips):
        state.update((list(boats), trips.tobytes()))
        if forgets:
            state.setTimeoutTimestamp(int(ends.max()))
    elif state.exists:
        state.remove()


def start_trip_overlaps(
    spark: SparkSession,
    trips_path: str,
    out_path: str,
    checkpoint_path: str,
    files_per_batch: int | None = None,
    keep_days: int | None = None,
    available_now: bool = True,
):
    """Start a query that reports each pair of overlapping trips of a reservation once both have arrived.

    The trips of a country's reservations that start in one week are remembered
    together, once each and as plain numbers, and arriving ones meet those that
    came before them, whatever the order.  So a pair is written once, and a
    remembered trip takes a few bytes.
    Arrived trips are kept for later ones; with ``keep_days`` only until a
    reservation that ends so many days later has come up, after which trips of
    the ended reservation are no longer awaited.
    """
    trips = read_trips(spark, trips_path, files_per_batch).select(*RK_TRIP, "takeoff", "arrival").dropna()
    forgets = keep_days is not None
    week = F.floor(F.unix_date("reservation_start_date") / 7).alias("week")
    columns = ["boat_country", "cni", week, *[F.unix_date(c).alias(c) for c in TRIP_DAYS]]
    if forgets:
        trips = trips.withColumn("ends", F.to_timestamp("reservation_end_date")).withWatermark("ends", f"{keep_days} days")
        columns.append("ends")

    def meet(key, arrived, state):
        return meet_trips(key, arrived, state, forgets)

    pairs = trips.select(*columns).groupBy("boat_country", "week").applyInPandasWithState(
        meet, OVERLAP_SCHEMA.replace(" date", " int"), "boats array<string>, trips binary", "append", "EventTimeTimeout" if forgets else "NoTimeout"
    )
    dates = [c if c in ("boat_country", "cni") else F.date_from_unix_date(c).alias(c) for c in pairs.columns]
    return _write(pairs.select(*dates), out_path, checkpoint_path, available_now)


def read_overlaps(spark: SparkSession, out_path: str) -> DataFrame:
    """The committed pairs of overlapping trips."""
    return spark.read.schema(OVERLAP_SCHEMA).parquet(out_path)


STREAM_TRIP_CHECKS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'period_order' AS rule, reservation_start_date, reservation_end_date, boat_country, cni, takeoff, arrival
  FROM trips WHERE takeoff > arrival
  UNION ALL
  SELECT 'same_endpoints', reservation_start_date, reservation_end_date, boat_country, cni, takeoff, arrival
  FROM trips WHERE from_latitude = to_latitude AND from_longitude = to_longitude
  UNION ALL
  SELECT 'before_reservation', reservation_start_date, reservation_end_date, boat_country, cni, takeoff, arrival
  FROM trips WHERE takeoff < reservation_start_date
  UNION ALL
  SELECT 'after_reservation', reservation_start_date, reservation_end_date, boat_country, cni, takeoff, arrival
  FROM trips WHERE arrival > reservation_end_date)
"""
