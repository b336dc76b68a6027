"""Overlapping trips found in a stream equal those found in the whole table."""

import pytest
from pyspark.sql import functions as F

from bosun.plans.rules import check_trip_overlap
from bosun.sources.tables import Booking, append_rows
from bosun.streaming import trip_checks


@pytest.mark.parametrize("keep_days", [None, 5000])
def test_pairs_do_not_depend_on_arrival(spark, odd_dir, tmp_path, keep_days):
    """Trips arrive in three files with a stop in between; some come twice, once with other insurance."""
    trips, source = Booking(spark, odd_dir).trips, str(tmp_path / "trips.parquet")
    part = F.pmod(F.xxhash64("takeoff", "skipper"), F.lit(3))
    spark.createDataFrame([], trips.schema).write.parquet(source)

    def run():
        folders = [str(tmp_path / name) for name in ("pairs", "checkpoint")]
        trip_checks.start_trip_overlaps(spark, source, *folders, files_per_batch=2, keep_days=keep_days).awaitTermination()
        return trip_checks.read_overlaps(spark, folders[0])

    append_rows(trips.filter(part == 2).coalesce(1), source, "trips")
    first = run().count()
    append_rows(trips.filter(part < 2).coalesce(1), source, "trips")
    append_rows(trips.filter(part == 2).withColumn("insurance", F.lit("other")).coalesce(1), source, "trips")
    found, expected = run(), check_trip_overlap(Booking(spark, odd_dir))
    assert 0 < first < found.count() == expected.count()
    assert found.exceptAll(expected).isEmpty()


def test_trips_are_remembered_together(spark, small_dir, tmp_path):
    """What the stream keeps is far less than an entry a trip, so it stays in memory with very many trips."""
    folders = [str(tmp_path / name) for name in ("pairs", "checkpoint")]
    query = trip_checks.start_trip_overlaps(spark, f"{small_dir}/trips.parquet", *folders)
    query.awaitTermination()
    kept = sum(operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"])
    assert 0 < kept < Booking(spark, small_dir).trips.select("takeoff", "cni").distinct().count()
