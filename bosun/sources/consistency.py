"""Tables reduced to the rows that satisfy all declared rules together.

The result is what a database enforcing the rules of ``bosun.model`` would
hold.  Of the rows that pass the column rules, exact repeats once, those are
dropped that share a key (none of them wins), then those that break a row
rule, then those with a reference to no kept row.  References lead from later
tables of ``BOOKING_TABLES`` to earlier ones, so one pass in that order
settles them all.

Each table's rows are dealt out once.  Rows that belong to one reservation or
certificate stay together for it, their key and their exact repeats.  For other
references only the values are looked up, and the rows meet the few that are
missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bosun.model import BOOKING_TABLES, REFERENCES, RK_AUTHORISATION, RK_TRIP, ROW_RULES, TABLES, Reference
from bosun.sources.loading import broken_rule
from bosun.sources.tables import Booking, cut_lineage, intermediate_tables, table_path, write_table

DROPPED_BY = "dropped_by"
STEPS = ("key", "rule", "reference")

# The columns that deal out rows, where these are not the whole key but a reference within it.
DEALT_BY = {"certificate_scopes": ("sailor", "issue_date"), "authorisations": RK_AUTHORISATION, "trips": RK_TRIP}
# Tables that stay small, however many bookings there are.
SMALL = ("countries", "boat_classes")


def unique_keys(name: str) -> list[tuple[str, ...]]:
    """The column groups of table ``name`` that no two rows may share."""
    return [TABLES[name].key, *([("iso_code",)] if name == "countries" else [])]


def _lost(rows: DataFrame, ref: Reference, parent: DataFrame) -> DataFrame:
    """The values of ``ref`` in ``rows`` that ``parent`` lacks, stored so that Spark knows how few they are."""
    cols = list(ref.child_cols)
    return cut_lineage(rows.select(*cols).distinct().join(parent, cols, "left_anti"), "lost")


def judge_rows(rows: DataFrame, name: str, kept: dict[str, DataFrame]) -> DataFrame:
    """Distinct ``rows`` of table ``name`` with the step that drops each, or null; ``kept`` holds the earlier tables."""
    shared = [F.count(F.lit(1)).over(Window.partitionBy(*key)) > 1 for key in unique_keys(name)]
    broken = [~F.expr(rule.condition) for rule in ROW_RULES if rule.table == name]
    step = F.when(reduce(lambda a, b: a | b, shared), "key")
    if broken:
        step = step.when(reduce(lambda a, b: a | b, broken), "rule")
    dealt = DEALT_BY.get(name, TABLES[name].key)
    judged = rows.repartition(*dealt).distinct().withColumn(DROPPED_BY, step)
    for ref in (r for r in REFERENCES if r.child == name):
        parent = kept[ref.parent].filter(ref.parent_filter or "true").select(*ref.parent_cols).toDF(*ref.child_cols)
        if ref.child_cols == dealt or ref.parent in SMALL:
            judged = judged.join(parent.withColumn("_found", F.lit(True)), list(ref.child_cols), "left")
            lost = F.col("_found").isNull()
        else:
            missing = _lost(rows, ref, parent).withColumnsRenamed({c: f"_{c}" for c in ref.child_cols}).withColumn("_found", F.lit(False))
            judged = judged.join(missing, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ref.child_cols], "left")
            lost = F.col("_found").isNotNull()
        judged = judged.withColumn(DROPPED_BY, F.coalesce(DROPPED_BY, F.when(lost, "reference"))).select(*rows.columns, DROPPED_BY)
    return judged


def build_tables(db: Booking, out_dir: str) -> DataFrame:
    """Write kept rows to ``out_dir/tables`` and dropped ones, with their step, to ``out_dir/quarantine``.

    Returns the number of rows read, dropped by each step and kept, per
    table, counted from what was written.
    """
    kept: dict[str, DataFrame] = {}
    counts = []
    with intermediate_tables(db.spark):
        for name in BOOKING_TABLES:
            judged = cut_lineage(judge_rows(db[name].filter(broken_rule(name).isNull()), name, kept), name)
            tables, quarantine = table_path(f"{out_dir}/tables", name), table_path(f"{out_dir}/quarantine", name)
            write_table(judged.filter(F.col(DROPPED_BY).isNull()).drop(DROPPED_BY), tables)
            write_table(judged.filter(F.col(DROPPED_BY).isNotNull()), quarantine)
            kept[name] = db.spark.read.parquet(tables)
            dropped = db.spark.read.parquet(quarantine).agg(
                *[F.count_if(F.col(DROPPED_BY) == step).alias(f"dropped_{step}") for step in STEPS]
            )
            counts.append(
                dropped.crossJoin(kept[name].agg(F.count(F.lit(1)).alias("rows_kept"))).select(
                    F.lit(name).alias("table_name"),
                    (F.col("rows_kept") + sum(F.col(f"dropped_{step}") for step in STEPS)).alias("rows_read"),
                    *[f"dropped_{step}" for step in STEPS],
                    "rows_kept",
                )
            )
    return reduce(DataFrame.unionByName, counts)


def _consistent_sql() -> str:
    """One relation of judged rows per table, each looking up its references in the ones before it."""
    judged, counts = [], []
    for name in BOOKING_TABLES:
        table = TABLES[name]
        typed = [f"{f.name} IS NOT NULL" for f in table.schema.fields]
        typed += [f"length({c}) <= {w}" for c, w in table.widths.items()]
        clash = " OR ".join(f"count(*) OVER (PARTITION BY {', '.join(key)}) > 1" for key in unique_keys(name))
        rules = " AND ".join(f"({r.condition})" for r in ROW_RULES if r.table == name) or "true"
        found = " AND ".join(
            f"({', '.join(f'c.{c}' for c in r.child_cols)}) IN (SELECT ({', '.join(r.parent_cols)}) FROM {r.parent}_judged "
            f"WHERE step = 'kept' AND {r.parent_filter or 'true'})"
            for r in REFERENCES
            if r.child == name
        )
        judged.append(
            f"{name}_unique AS (SELECT *, {clash} AS clash FROM (SELECT DISTINCT * FROM {name} WHERE {' AND '.join(typed)})),\n"
            f"{name}_judged AS MATERIALIZED (SELECT *, CASE WHEN clash THEN 'key' WHEN NOT ({rules}) THEN 'rule' "
            f"WHEN NOT ({found or 'true'}) THEN 'reference' ELSE 'kept' END AS step FROM {name}_unique c)"
        )
        steps = ", ".join(f"count(*) FILTER (WHERE step = '{step}')" for step in (*STEPS, "kept"))
        counts.append(f"SELECT '{name}', count(*), {steps} FROM {name}_judged")
    return "WITH " + ",\n".join(judged) + "\n" + "\nUNION ALL\n".join(counts)


BUILD_CONSISTENT_TABLES_SQL = _consistent_sql()
