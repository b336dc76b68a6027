"""Shards of documents along a Hilbert curve, so that files can be skipped by any of several properties.

Each property of a document is reduced to a few bits that keep its order and
divide the documents evenly.  A Hilbert curve visits all combinations so that
neighbours on the curve are close in every property.  Documents are sorted
along it and cut into runs of equal length: each shard then spans a narrow
range of every property, and a reader that filters on one skips most files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bosun.llm.ordering import add_running_total
from bosun.sources.tables import cut_lineage

SHARDS = 8
BITS = 6


def quantise(rows: DataFrame, column: str, bits: int) -> DataFrame:
    """Add ``<column>_level``: the rank of the value among all rows, in ``2**bits`` equally filled steps.

    Equal values share a level and missing ones come first.
    """
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    ranks = add_running_total(counts, [], [column], "n", "before")
    total = F.broadcast(rows.agg(F.count(F.lit(1)).alias("total")))
    level = F.floor(F.col("before") * (1 << bits) / F.col("total")).cast("long")
    levels = ranks.crossJoin(total).select(F.col(column).alias("_value"), level.alias(f"{column}_level"))
    return rows.join(levels, rows[column].eqNullSafe(levels["_value"])).drop("_value")


def hilbert_index(rows: DataFrame, levels: Sequence[str], bits: int, name: str) -> DataFrame:
    """Replace the columns ``levels``, each of ``bits`` bits, by the position on the Hilbert curve through them.

    First the axes are turned, from the coarsest bit down, as the curve turns
    in each of its cells; the Gray code of the turned bits is the position.
    """
    first, last = levels[0], levels[-1]
    for bit in range(bits - 1, 0, -1):
        below = F.lit((1 << bit) - 1)
        for axis in levels:
            is_set = _bit(F.col(axis), bit) == 1
            swap = F.col(first).bitwiseXOR(F.col(axis)).bitwiseAND(below)
            turned = {first: F.when(is_set, F.col(first).bitwiseXOR(below)).otherwise(F.col(first).bitwiseXOR(swap))}
            if axis != first:
                turned[axis] = F.when(is_set, F.col(axis)).otherwise(F.col(axis).bitwiseXOR(swap))
            rows = rows.withColumns(turned)
    for before, axis in zip(levels, levels[1:]):
        rows = rows.withColumn(axis, F.col(axis).bitwiseXOR(F.col(before)))
    flips = F.lit(0).cast("long")
    for bit in range(bits - 1, 0, -1):
        flips = flips.bitwiseXOR(_bit(F.col(last), bit) * ((1 << bit) - 1))
    rows = rows.withColumn("_flips", flips)
    index = F.lit(0).cast("long")
    for bit in range(bits - 1, -1, -1):
        for axis in levels:
            index = index * 2 + _bit(F.col(axis).bitwiseXOR(F.col("_flips")), bit)
    return rows.withColumn(name, index).drop("_flips", *levels)


def _bit(value: Column, bit: int) -> Column:
    return F.shiftright(value, bit).bitwiseAND(F.lit(1))


def assign_shards(rows: DataFrame, properties: Sequence[str], ties: Sequence[str], shards: int = SHARDS) -> DataFrame:
    """Add ``curve``, ``shard`` and ``slot`` to ``rows``: shards hold equally many rows, at most one apart.

    ``slot`` numbers the rows of a shard from 0.  ``ties`` order the rows of
    one point of the curve.  Missing properties are allowed.
    """
    for column in properties:
        rows = quantise(rows, column, BITS)
    rows = hilbert_index(rows, [f"{c}_level" for c in properties], BITS, "curve")
    placed = add_running_total(rows.withColumn("_one", F.lit(1).cast("long")), [], ["curve", *ties], "_one", "_place")
    total = F.broadcast(rows.agg(F.count(F.lit(1)).alias("_total")))
    shard = F.expr(f"_place * {shards} div _total")
    start = F.expr(f"(_shard * _total + {shards - 1}) div {shards}")
    return (
        placed.crossJoin(total)
        .withColumn("_shard", shard)
        .withColumns({"shard": F.col("_shard").cast("int"), "slot": F.col("_place") - start})
        .drop("_one", "_place", "_total", "_shard")
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, along a curve through language, source and size."""
    text = F.coalesce("text", F.lit(""))
    rows = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    placed = assign_shards(cut_lineage(rows, "properties"), ["lang", "source", "size"], ["text_crc32", "doc_id"])
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )
