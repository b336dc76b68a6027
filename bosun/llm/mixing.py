"""Mixing of sources by temperature, realised as blocks in which every source has its share.

Taken as they are, large sources drown small ones.  Raising each source's
share of tokens to an exponent between 0 and 1 evens the mix out, at the cost
of repeating small sources.  The exponent is found by bisection: the most even
mix in which no source is passed more often than a limit, or one with a given
entropy.  A source is passed in a new random order each time, and its stream is
dealt over blocks that all hold the same proportions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bosun.llm.ordering import add_running_total
from bosun.sources.tables import cut_lineage

MAX_PASSES = 2.0
BLOCK_TOKENS = 1_000_000
BISECTIONS = 20


def choose_exponent(totals: DataFrame, max_passes: float = MAX_PASSES, entropy: float | None = None) -> float:
    """The exponent for the token ``totals`` (source, tokens) of the sources.

    With ``entropy`` (in nats) the mix gets at least that much, or all that is
    possible; otherwise the smallest exponent is taken at which the most
    repeated source is passed at most ``max_passes`` times as often as the
    least repeated.  Every step is one aggregate over the sources.
    """
    whole = totals.agg(F.sum("tokens")).first()[0]
    if not whole:
        return 1.0
    share = F.col("tokens") / whole
    low, high = 0.0, 1.0
    for _ in range(BISECTIONS):
        middle = (low + high) / 2
        raised = F.pow(share, F.lit(middle))
        z, logs, most, least = totals.filter("tokens > 0").agg(
            F.sum(raised), F.sum(raised * F.log(share)), F.max(raised / share), F.min(raised / share)
        ).first()
        if entropy is None:
            even_enough = most / least > max_passes
        else:
            even_enough = math.log(z) - middle * logs / z >= entropy
        low, high = (middle, high) if even_enough else (low, middle)
    return high if entropy is None else low


def mix_sources(documents: DataFrame, max_passes: float = MAX_PASSES, entropy: float | None = None) -> DataFrame:
    """The documents of a mix: (doc_id, source, n_tokens, pass, block, place), one row for each time one is shown.

    The budget is the least at which the least repeated source is passed
    once in full, so no document is lost.  A source's last pass ends with the
    document that reaches its budget.  Blocks of about BLOCK_TOKENS tokens hold
    each source by its weight; ``place`` orders a block at random.  Tokens are
    words between white space.  A missing source is a source of its own, a
    document without words is shown once for each full pass.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^ \t\n\x0B\f\r]+")), F.lit(0)).cast("long")
    rows = cut_lineage(documents.select("doc_id", "source", words.alias("n_tokens")), "tokens")
    totals = cut_lineage(rows.groupBy("source").agg(F.sum("n_tokens").alias("tokens")), "totals")
    exponent = choose_exponent(totals, max_passes, entropy)
    rate = F.when(F.col("tokens") > 0, F.pow(F.col("tokens").cast("double"), F.lit(exponent - 1)))
    least = totals.agg(F.min(rate).alias("least"), F.sum(rate * F.col("tokens")).alias("all"))
    plan = totals.crossJoin(F.broadcast(least)).select(
        F.col("source").alias("_source"),
        "tokens",
        F.coalesce(rate / F.col("least"), F.lit(1.0)).alias("passes"),
        F.coalesce(rate * F.col("tokens") / F.col("all"), F.lit(0.0)).alias("weight"),
    )
    shown = (
        rows.join(plan, rows["source"].eqNullSafe(plan["_source"]))
        .drop("_source")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.ceil(F.col("passes") - 1e-6).cast("int") - 1)))
        .withColumn("place", F.xxhash64("doc_id", "pass"))
    )
    placed = add_running_total(shown, ["source", "pass"], ["place", "doc_id"], "n_tokens", "before")
    position = F.col("pass") * F.col("tokens") + F.col("before")
    block = F.when(F.col("weight") > 0, F.floor(position / (F.col("weight") * BLOCK_TOKENS))).otherwise(0)
    in_budget = (F.col("pass") == 0) | (position < F.col("passes") * F.col("tokens"))
    return placed.filter(in_budget).select("doc_id", "source", "n_tokens", "pass", block.alias("block"), "place")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents by source."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def repeat_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with every row as often as the mix shows its doc_id, all columns kept; rows without doc_id stay once.

    A source's last pass ends at some place, and a document's place follows
    from its doc_id. So the last document shown of each source tells how often
    every other is, and whole texts need not be exchanged. Only a doc_id found
    in several sources is looked up: it counts with the one that shows it most.
    """
    shown = cut_lineage(mix_sources(documents).select("doc_id", "source", "pass", "place"), "shown")
    last = shown.groupBy(F.col("source").alias("_source")).agg(F.max(F.struct("pass", "place", "doc_id")).alias("_last"))
    sources = F.count_distinct("source") + F.max(F.col("source").isNull().cast("int"))
    several = shown.groupBy(F.col("doc_id").alias("_doc")).agg((F.max("pass") + 1).alias("_most"), sources.alias("_sources"))
    several = cut_lineage(several.filter("_sources > 1").drop("_sources"), "several")
    place = F.xxhash64(documents["doc_id"], F.col("_last.pass")).alias("place")
    is_in_last = F.struct(place, documents["doc_id"]) <= F.struct("_last.place", "_last.doc_id")
    times = F.when(documents["doc_id"].isNull(), 1).otherwise(F.coalesce("_most", F.col("_last.pass") + is_in_last.cast("int")))
    joined = documents.join(cut_lineage(last, "last"), documents["source"].eqNullSafe(F.col("_source")))
    joined = joined.join(several, documents["doc_id"] == F.col("_doc"), "left")
    return joined.select(*[documents[c] for c in documents.columns], F.explode(F.sequence(F.lit(1), times)).alias("_time")).drop("_time")
