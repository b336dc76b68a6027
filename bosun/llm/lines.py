"""Removal of lines that many documents share, counted in levelled runs that grow batch by batch.

Menus, licence notes and cookie banners stand in thousands of documents.  How
many documents hold a line is kept in runs: tables of line keys with their
counts, hashed into the same buckets and sorted.  Every new batch is merged
against the runs first, which leaves out lines already known to be common, and
then adds a run of its own.  When a level has FANOUT runs they are merged into
one run of the next level, so a key is rewritten only a few times however many
batches arrive.

A line's key is a hash of the line without white space at its ends and with
A to Z in lower case.  A line without any other character has no key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bosun.sources.tables import cut_lineage, store_sorted

MIN_DOCUMENTS = 10
FANOUT = 3
BATCHES = 4
SPACES = " \t\n\x0b\f\r"


def line_keys(text: Column) -> Column:
    """The keys of all lines of a text in order, null for blank ones; a missing text is one empty line."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    keys = F.transform(F.split(lower, "\n", -1), lambda line: F.xxhash64(F.btrim(line, F.lit(SPACES))))
    return F.transform(keys, lambda key: F.nullif(key, F.xxhash64(F.lit(""))))


class LineRuns:
    """Document counts of line keys over all batches added so far.

    ``levels`` holds the runs, each a table (line, documents), newest level
    first.  Runs are written once and never changed.
    """

    def __init__(self, min_documents: int = MIN_DOCUMENTS, buckets: int = 200):
        self.min_documents = min_documents
        self.buckets = buckets
        self.levels: list[list[DataFrame]] = [[]]

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, batch: DataFrame) -> None:
        """Count the lines of ``batch`` (keys array<long>), one row for each document."""
        lines = batch.select(F.explode(F.array_distinct("keys")).alias("line")).filter("line is not null")
        counts = lines.groupBy("line").agg(F.count("line").alias("documents"))
        for run in self.runs():
            known = run.filter(F.col("documents") >= self.min_documents)
            counts = counts.join(known.hint("merge"), "line", "left_anti")
        self._store(counts, 0)

    def _store(self, counts: DataFrame, level: int) -> None:
        self.levels[level].append(store_sorted(counts, "line", self.buckets, "lines"))
        if len(self.levels[level]) == FANOUT:
            merged, self.levels[level] = self._merge(self.levels[level]), []
            if level + 1 == len(self.levels):
                self.levels.append([])
            self._store(merged, level + 1)

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame:
        # read as plain files: Spark 4.1 takes a union of bucketed tables for bucketed, and groups it wrongly
        files = [file for run in runs for file in run.inputFiles()]
        rows = runs[0].sparkSession.read.schema(runs[0].schema).parquet(*files)
        return rows.groupBy("line").agg(F.sum("documents").alias("documents"))

    def common(self) -> DataFrame:
        """The keys that at least ``min_documents`` documents hold: (line)."""
        return self._merge(self.runs()).filter(F.col("documents") >= self.min_documents).select("line")


def drop_common_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """Every document without the lines that at least ``min_documents`` documents hold.

    Returns one row for each row of ``documents`` (doc_id, text): n_lines,
    n_dropped and the text of the other lines.  Missing and empty texts are
    one empty line; blank lines stay.  Each row is a document, also where a
    doc_id repeats or is missing.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    documents = documents.withColumn("text_key", F.xxhash64("text"))
    keys = cut_lineage(documents.select("doc_id", "text_key", line_keys(F.col("text")).alias("keys")), "line-keys")

    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = LineRuns(min_documents, buckets)
    for batch in range(batches):
        runs.add(keys.filter(F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(batches)) == batch))

    common = cut_lineage(runs.common(), "common-lines")
    placed = keys.select("doc_id", "text_key", F.posexplode("keys").alias("place", "line"))
    found = placed.join(common, "line", "left_semi").groupBy("doc_id", "text_key")
    found = found.agg(F.sort_array(F.collect_set("place")).alias("places"))  # a repeated row has the same places
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "places")

    same = documents["doc_id"].eqNullSafe(found["_id"]) & (documents["text_key"] == found["_key"])
    places = F.coalesce("places", F.array().cast("array<int>"))
    return documents.join(found, same, "left").select(
        "doc_id",
        (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.size(places).cast("long").alias("n_dropped"),
        F.when(F.col("places").isNull(), F.col("text")).otherwise(_without(F.col("text"), places)).alias("text"),
    )


def _without(text: Column, places: Column) -> Column:
    """``text`` without its lines at ``places``, which are in order: what lies between two of them stays."""

    def join(lines: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), F.transform(places, lambda place: place + 1))
        ends = F.concat(places, F.array(F.size(lines)))
        kept = F.zip_with(starts, ends, lambda start, end: F.slice(lines, start + 1, end - start))
        return F.array_join(F.flatten(kept), "\n")

    # a lambda binds the lines, which are then split once and not for every gap
    return F.element_at(F.transform(F.array(F.split(text, "\n", -1)), join), 1)


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its lines counted and a digest of the text without common lines."""
    cleaned = drop_common_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
