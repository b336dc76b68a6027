"""Reading and writing the booking tables.

Every table is read with its declared schema (no inference), so a query sees
the same Spark types whatever wrote the files.  ``Booking`` reads lazily:
a query touches only the tables it uses, and Catalyst prunes their columns
and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bosun.model import TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (file or folder of Parquet)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table at ``path`` with the declared schema of table ``name``."""
    return spark.read.schema(TABLES[name].schema).parquet(path)


REMOVED, ADDED, COMMIT = "removed", "added", "committed"

# The keys of the rows that a change batch removes from a table, and the rows it adds.
Delta = tuple[DataFrame | None, DataFrame | None]


class Booking:
    """The booking tables of one folder, read on first use.

    Attribute access (``db.trips``) or indexing (``db["trips"]``) returns a
    DataFrame.  Tables can be replaced by given DataFrames.  ``changes`` names
    the folders of change batches to apply on top, in order; a batch that was
    not committed is ignored.  ``folded`` names a folder of tables with earlier
    batches folded in, which are read instead of those in ``tables_dir``.
    Without a stored ``date_interval`` table, it holds the periods of the
    stored reservations.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str | None = None,
        changes: Sequence[str] = (),
        folded: str | None = None,
        **tables: DataFrame,
    ):
        self.spark = spark
        self.tables_dir = tables_dir
        self.changes = [c for c in changes if is_committed(spark, c)]
        self.folded = folded if folded and is_committed(spark, folded) else None
        self._tables: dict[str, DataFrame] = dict(tables)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = apply_deltas(self._stored(name), [self.delta(c, name) for c in self.changes])
        return self._tables[name]

    def delta(self, change: str, name: str) -> Delta:
        """The keys that the batch in folder ``change`` removes from table ``name``, and the rows it adds."""
        parts = [f"{change}/{kind}/{name}" for kind in (REMOVED, ADDED)]
        removed, added = [self.spark.read.parquet(p) if path_exists(self.spark, p) else None for p in parts]
        return removed, added

    def _stored(self, name: str) -> DataFrame:
        if name == "date_interval" and not self.has(name):
            reservations = self._tables.get("reservations")
            reservations = self._stored("reservations") if reservations is None else reservations
            return reservations.select("start_date", "end_date").distinct()
        if self.tables_dir is None:
            raise KeyError(name)
        return scan_table(self.spark, self.path_of(name), name)

    def path_of(self, name: str) -> str:
        """``<tables_dir>/<name>.parquet``, or ``<tables_dir>/<name>`` when only that exists; first in ``folded``."""
        if self.folded and path_exists(self.spark, table_path(self.folded, name)):
            return table_path(self.folded, name)
        path = table_path(self.tables_dir, name)
        plain = f"{self.tables_dir.rstrip('/')}/{name}"
        if not path_exists(self.spark, path) and path_exists(self.spark, plain):
            return plain
        return path

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return self[name]

    def has(self, name: str) -> bool:
        """Whether table ``name`` is given or stored in the tables folder."""
        if name in self._tables:
            return True
        return self.tables_dir is not None and path_exists(self.spark, self.path_of(name))

    def replace(self, **tables: DataFrame) -> "Booking":
        merged = dict(self._tables)
        merged.update(tables)
        return Booking(self.spark, self.tables_dir, self.changes, self.folded, **merged)




def apply_delta(table: DataFrame, removed: DataFrame | None, added: DataFrame | None) -> DataFrame:
    """``table`` without the rows whose key is in ``removed``, and with those of ``added``."""
    if removed is not None:
        table = table.join(removed, removed.columns, "left_anti")
    return table if added is None else table.unionByName(added)


def apply_deltas(table: DataFrame, deltas: Sequence[Delta]) -> DataFrame:
    """``table`` with the change batches ``deltas`` applied in order.

    A row counts unless a later batch removes its key, or the same batch does
    and the row was there before.  So only the last removal of each key
    matters, and all batches together take one join (one for each set of
    columns that removals go by), however many there are.
    """
    if len(deltas) < 2:
        return apply_delta(table, *deltas[0]) if deltas else table
    columns = table.columns
    table = table.withColumn("_batch", F.lit(0))
    removals: dict[tuple[str, ...], list[DataFrame]] = {}
    for batch, (removed, added) in enumerate(deltas, 1):
        if added is not None:
            table = table.unionByName(added.withColumn("_batch", F.lit(batch)))
        if removed is not None:
            removals.setdefault(tuple(sorted(removed.columns)), []).append(removed.withColumn("_gone", F.lit(batch)))
    for keys, parts in removals.items():
        last = reduce(DataFrame.unionByName, parts).groupBy(*keys).agg(F.max("_gone").alias("_gone"))
        table = table.join(last, list(keys), "left").filter("_gone is null or _batch >= _gone").drop("_gone")
    return table.select(*columns)


def commit_change(removed: dict[str, DataFrame], added: dict[str, DataFrame], folder: str) -> None:
    """Write the rows a batch removes and adds, table by table, and a commit record when all are stored.

    What is written follows the batch, not the tables.  Readers respect only
    committed batches, so one that stops half way has changed nothing.
    """
    parts = [(f"{folder}/{REMOVED}/{n}", df) for n, df in removed.items()]
    commit_tables(parts + [(f"{folder}/{ADDED}/{n}", df) for n, df in added.items()], folder)


def commit_tables(parts: Sequence[tuple[str, DataFrame]], folder: str) -> None:
    """Write every (path, table), and then a record that marks ``folder`` as complete."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda part: write_table(part[1], part[0]), parts))
    spark = parts[0][1].sparkSession
    write_table(spark.createDataFrame([(path,) for path, _ in parts], "path string"), f"{folder}/{COMMIT}")


def is_committed(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder}/{COMMIT}/_SUCCESS")


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and intermediate tables.

    It is ``spark.checkpoint.dir`` of the session.  Only a local session
    without one gets a fresh temporary folder (and uses it as its checkpoint
    folder); a cluster session without one is a configuration error, since
    executors cannot see a machine-local folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    local = tempfile.mkdtemp(prefix="bosun-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


# Stage folders written by cut_lineage inside an ``intermediate_tables`` block.
_STAGES: ContextVar[list[str] | None] = ContextVar("bosun_stages", default=None)


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a table in the shared folder and return a DataFrame reading it.

    Used where a plan would otherwise recompute one input in many branches.
    The rows are computed once and stored reliably, so later branches, and
    tasks retried after an executor is lost, read them instead of
    recomputing what came before.
    """
    spark = df.sparkSession
    path = _new_stage(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def store_sorted(df: DataFrame, key: str | list[str], buckets: int, name: str = "run") -> DataFrame:
    """Like ``cut_lineage``, with the rows hashed by ``key``, one column or several, into ``buckets`` sorted files.

    Tables stored with the same number of buckets join and group on ``key``
    without another shuffle.  Spark keeps the number of buckets in its
    catalog only, so the table has an entry there until it has been opened.
    """
    spark = df.sparkSession
    entry = f"bosun_{name}_{uuid.uuid4().hex}"
    df.write.bucketBy(buckets, key).sortBy(key).option("path", _new_stage(spark, name)).saveAsTable(entry)
    table = spark.table(entry)
    spark.sql(f"DROP TABLE {entry}")  # the files belong to the folder, not to the catalog, and stay
    return table


# By what the rows of a table meet those of others: their boat or, where it has none, their sailor.
MEETS_BY = {
    "boats": ["country", "cni"],
    "reservations": ["country", "cni"],
    "authorisations": ["boat_country", "cni"],
    "trips": ["boat_country", "cni"],
    "sailors": ["email"],
    "sailor_grades": ["email"],
    "certificates": ["sailor"],
    "certificate_scopes": ["sailor"],
}


def stored_by_key(db: Booking, names: Sequence[str] = tuple(MEETS_BY), parallelism: int = 4) -> Booking:
    """``db`` with the tables ``names`` hashed and sorted by their columns in MEETS_BY, each written once without a shuffle."""
    buckets = int(db.spark.conf.get("spark.sql.shuffle.partitions"))
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        context = copy_context()
        stored = pool.map(lambda name: context.copy().run(store_sorted, db[name], MEETS_BY[name], buckets, name), names)
        return db.replace(**dict(zip(names, stored)))


def _new_stage(spark: SparkSession, name: str) -> str:
    """The path of a new intermediate table, which an ``intermediate_tables`` block removes at its end."""
    folder = new_run_dir(spark, name)
    stages = _STAGES.get()
    if stages is not None:
        stages.append(folder)
    return f"{folder}/{name}.parquet"


@contextmanager
def intermediate_tables(spark: SparkSession):
    """Remove the stage folders that ``cut_lineage`` writes inside the block, when it ends.

    Only folders this block created are removed.  Use it around work whose
    results are written elsewhere before the block ends; DataFrames that
    still read a stage must not outlive it.
    """
    stages: list[str] = []
    token = _STAGES.set(stages)
    try:
        yield
    finally:
        _STAGES.reset(token)
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for folder in stages:
            hpath = jvm.org.apache.hadoop.fs.Path(folder)
            hpath.getFileSystem(conf).delete(hpath, True)


@contextmanager
def joins_by_stored_key(spark: SparkSession):
    """Let joins inside the block use tables of ``store_sorted`` as they are when they match on more columns than these are hashed by.

    Spark would shuffle such tables again, lest few keys hold most rows.
    """
    option = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(option)
    spark.conf.set(option, "false")
    try:
        yield
    finally:
        spark.conf.set(option, before)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused output folder for one run of ``job``."""
    return f"{shared_dir(spark)}/bosun/{job}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet at ``path``."""
    df.write.mode(mode).parquet(path)


def append_rows(rows: DataFrame, path: str, name: str) -> None:
    """Append ``rows`` to table ``name`` at ``path``, matching columns by name.

    Only new files are written; the files already there are neither read
    nor rewritten.
    """
    spark = rows.sparkSession
    if path_exists(spark, path) and not is_dir(spark, path):
        raise ValueError(f"{path} is a single file; appending needs a table folder")
    columns = TABLES[name].columns if name in TABLES else rows.columns
    rows.select(*columns).write.mode("append").parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop so any file system works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder (a table of many files) rather than one file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


__all__ = [
    "Booking",
    "append_rows",
    "apply_delta",
    "apply_deltas",
    "commit_change",
    "commit_tables",
    "cut_lineage",
    "intermediate_tables",
    "joins_by_stored_key",
    "new_run_dir",
    "path_exists",
    "is_dir",
    "scan_table",
    "shared_dir",
    "store_sorted",
    "stored_by_key",
    "table_path",
    "write_table",
]
