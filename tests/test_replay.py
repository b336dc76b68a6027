"""The whole form log at once equals applying one request after another."""

import datetime as dt

import pytest

from bosun import jobs
from bosun.model import TABLES
from bosun.sources.tables import Booking
from tests import sequential

COMPARED = {"trips": ["takeoff", "arrival", "skipper", "reservation_start_date", "reservation_end_date", "boat_country", "cni"]}


def contents(db, name):
    return {tuple(r) for r in db[name].select(*COMPARED.get(name, TABLES[name].columns)).collect()}


def test_replay_equals_the_sequential_model(spark, tables_dir, tmp_path):
    batch = str(tmp_path / "batch")
    found = {r.request_id: r.status for r in jobs.replay_change_log(spark, tables_dir, batch).collect()}
    expected, tables = sequential.replay(tables_dir, sequential.normalised(tables_dir))
    differing = {k: (found.get(k), expected.get(k)) for k in found.keys() | expected.keys() if found.get(k) != expected.get(k)}
    assert not differing, f"{len(differing)} differ, e.g. {list(differing.items())[:5]}"
    after = Booking(spark, tables_dir, changes=[batch])
    for name, rows in tables.items():
        assert contents(after, name) == rows, name


@pytest.fixture
def club(spark):
    """One boat, two places and one senior sailor, all made up."""
    rows = {
        "boats": [("PRT", 2000, "B1", "Gull", 8, "A")],
        "locations": [(1, 2, "a", "PRT"), (3, 4, "b", "PRT")],
        "sailors": [("s@x", "S", "One")],
        "sailor_grades": [("s@x", "senior")],
    }
    names = [*rows, "certificates", "reservations", "authorisations", "trips", "date_interval"]
    cast = {n: [f"CAST({f.name} AS {f.dataType.simpleString()}) {f.name}" for f in TABLES[n].schema.fields] for n in names}
    plain = {n: spark.createDataFrame(rows[n], TABLES[n].columns) if n in rows else None for n in names}
    return {n: spark.createDataFrame([], TABLES[n].schema) if df is None else df.selectExpr(*cast[n]) for n, df in plain.items()}
