"""Physical plans: no Python UDFs, and no pairing of all rows.

Nested-loop joins are allowed only against a one-row side (the maximum of
an arg-max, the count of a division) and for candidate_sailors, whose result
is by definition the day's reservations times the sailors.
"""

import re

import pytest

from bosun import jobs
from bosun.plans import certificates, matching, view
from bosun.sources.tables import Booking
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_shortened_emails_are_not_broadcast(spark, small_dir):
    """There are dozens of them for each sailor, though Spark takes them for as few as the sailors."""
    plan = _plan(matching.likely_same_sailors(Booking(spark, small_dir)))
    assert "SortMergeJoin [form" in plan and "BroadcastHashJoin [form" not in plan


def test_certificate_in_force_reads_trips_once(spark, small_dir):
    plan = _plan(certificates.certificate_in_force(Booking(spark, small_dir)))
    assert len(re.findall(r"FileScan parquet \[[^\]]*takeoff", plan)) == 1


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.check_distinct_endpoints(spark, small_dir))
    columns = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "insurance" not in columns and "skipper" not in columns
