"""Many change batches read and fold like one table to which they were applied one after another."""

import random

from bosun import jobs
from bosun.model import TABLES
from bosun.sources.compaction import CHANGED, compare_tables
from bosun.sources.tables import Booking, apply_deltas, commit_change, intermediate_tables, joins_by_stored_key, stored_by_key
from tests import sequential


def test_batches_apply_in_order(spark):
    """Keys removed and added again, in the same batch and in others; all made up for the test."""
    pick = random.Random(3)
    rows = [(e, f"old{i}") for i, e in enumerate("aabcdefg")] + [(None, "no key")]
    deltas, schema = [], "email string, name string"
    table = spark.createDataFrame(rows, schema)
    for batch in range(12):
        removed = pick.sample("abcdefghij", pick.randrange(3))
        added = [(e, f"new{batch}") for e in pick.sample("abcdefghij", pick.randrange(3))]
        by_name = [(pick.choice("abc"), f"new{batch - 2}")] if batch % 4 == 3 else []
        gone = spark.createDataFrame(by_name, schema) if by_name else spark.createDataFrame([(e,) for e in removed], "email string")
        rows = [r for r in rows if (r not in by_name if by_name else r[0] not in removed)] + added
        deltas.append((gone, spark.createDataFrame(added, schema) if added else None))
    found = apply_deltas(table, deltas)
    assert sorted(map(str, found.collect())) == sorted(str(r) for r in spark.createDataFrame(rows, schema).collect())
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 2  # one for removals by email, one for those by email and name


def test_compaction_equals_the_sequential_model(spark, small_dir, tmp_path):
    folder = str(tmp_path / "folded")
    found = {r.table_name: tuple(r[1:]) for r in jobs.compact_changes(spark, small_dir, folder).collect()}
    _, after = sequential.replay(small_dir, sequential.normalised(small_dir))
    for name in ("sailors", "sailor_grades", "reservations", "authorisations"):
        before = {tuple(r[c] for c in TABLES[name].columns) for r in sequential.rows(small_dir, name)}
        assert found[name] == (len(before), len(before - after[name]), len(after[name] - before), len(after[name])), name
    assert found["trips"][0] - found["trips"][1] + found["trips"][2] == found["trips"][3]


def test_folding_again_changes_nothing(spark, small_dir, tmp_path):
    batches = [str(tmp_path / f"{i}") for i in range(2)]
    for batch, name in zip(batches, "ab"):
        sailor = spark.createDataFrame([(f"{name}@x", name, name)], TABLES["sailors"].schema)
        commit_change({"sailors": sailor.select("email")}, {"sailors": sailor}, batch)
    first = {r.table_name: r for r in jobs.compact_changes(spark, small_dir, str(tmp_path / "once"), [*batches, *batches]).collect()}
    assert first["sailors"].rows_added == 2 and first["trips"].rows_added == first["trips"].rows_removed == 0
    folded = Booking(spark, small_dir, batches, folded=str(tmp_path / "once"))
    assert folded.sailors.distinct().count() == first["sailors"].rows_after and folded.boats.count() > 0


def test_only_touched_rows_are_compared(spark, small_dir, tmp_path):
    """Rows removed, added again unchanged, repeated and without a key; the sailors are made up for the test."""
    schema = TABLES["sailors"].schema
    rows = [*[(f"{i}@x", "a", "b") for i in range(8)], ("0@x", "a", "b"), ("1@x", "c", "d"), (None, "no", "key")]
    batches = [str(tmp_path / f"{i}") for i in range(2)]
    added = [("0@x", "a", "b"), ("2@x", "new", "b"), ("7@x", "a", "b"), (None, "no", "key"), (None, "also", "none"), ("9@x", "a", "b")]
    gone = [spark.createDataFrame([(e,) for e in emails], "email string") for emails in (["0@x", "1@x", "2@x"], ["9@x", "3@x"])]
    commit_change({"sailors": gone[0]}, {"sailors": spark.createDataFrame(added, schema)}, batches[0])
    commit_change({"sailors": gone[1]}, {}, batches[1])
    with intermediate_tables(spark), joins_by_stored_key(spark):
        before = Booking(spark, small_dir, sailors=spark.createDataFrame(rows, schema))
        found = compare_tables(stored_by_key(before, CHANGED), batches)
        plan = found._jdf.queryExecution().executedPlan().toString()
        counts = {r.table_name: tuple(r[1:]) for r in found.collect()}
    assert counts["sailors"] == (10, 4, 2, 8) and counts["trips"][1:3] == (0, 0)
    assert plan.count("Bucketed: true") == len(CHANGED)  # whole tables are counted as they are stored, without a shuffle
