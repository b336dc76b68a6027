"""What each filter of a chain costs, for every order in which the chain could run.

A filter that looks strict may only remove what others remove anyway, and
which one gets the blame depends on the order.  Documents are therefore
reduced to the set of filters they fail, and only the counts of these sets are
looked at.  A document leaves at the least position, within the order, of any
filter it fails: a product of the sets' matrix with the matrix of positions
that takes the minimum where an ordinary one adds, and adds where it
multiplies.  Scattering the counts to these steps gives the removals of all
orders at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bosun.llm.batches import map_groups, map_rows
from bosun.llm.hashing import hash_words
from bosun.sources.tables import cut_lineage

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
FILTERS = "ABCDE"  # few words, few different words, many capitals, a symbol, a copy
COPY = FILTERS.index("E")

_CAPITAL, _SYMBOL = np.zeros((2, 256), dtype=bool)
_CAPITAL[ord("A") : ord("Z") + 1] = True
_SYMBOL[list(b"#$%&*|")] = True

JUDGED = "doc_id long, part string, failed int, digest binary"
REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def judge(text: bytes) -> int:
    """The filters that a text fails by itself, one bit each from the first on."""
    data = np.frombuffer(text, dtype=np.uint8)
    codes = hash_words(text).codes
    chars = len(data) - int(((data & 0xC0) == 0x80).sum())
    fails = (
        len(codes) < MIN_WORDS,
        100 * len(np.unique(codes)) < MIN_DISTINCT_PERCENT * len(codes),
        100 * int(_CAPITAL[data].sum()) > MAX_CAPITALS_PERCENT * chars,
        bool(_SYMBOL[data].any()),
    )
    return sum(fail << i for i, fail in enumerate(fails))


def count_failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents fail each set of filters: (part, failed, documents, good, toxic).

    ``documents`` has doc_id, text and lang, which is the part; ``labels`` has
    doc_id, quality and toxic for some of them.  Missing texts count as
    empty, a missing language as the part "".  Of equal texts all but the one
    with the least doc_id are copies; where that is ambiguous, because ids
    repeat or are missing, exactly one is no copy.  Labels that repeat count
    once, and say yes if any of them does.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", F.coalesce("lang", F.lit("")), F.unhex(F.md5(text)), text)
    judged = map_rows(rows, lambda rows: ((doc, part.decode(), judge(text), digest) for doc, part, digest, text in rows), JUDGED)
    known = labels.groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).cast("long").alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).cast("long").alias("toxic"),
    )
    judged = cut_lineage(judged.join(known, "doc_id", "left").fillna(0, ["good", "toxic"]), "judged")

    # every row counts as a copy first; then the first row of each text is taken out and put back as none
    pattern = ["part", "failed", "good", "toxic"]
    copies = judged.groupBy(*pattern).agg(F.count(F.lit(1)).alias("n"))
    first = judged.groupBy("digest").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", *pattern)).alias("first"))
    first = first.select(*[f"first.{c}" for c in pattern]).groupBy(*pattern).agg(F.count(F.lit(1)).alias("n"))
    as_copy = F.col("failed").bitwiseOR(F.lit(1 << COPY)).alias("failed")
    counts = copies.select("part", as_copy, "good", "toxic", "n")
    counts = counts.union(first.select("part", as_copy, "good", "toxic", -F.col("n"))).union(first)
    return counts.groupBy("part", "failed").agg(
        F.sum("n").alias("documents"),
        F.sum(F.col("n") * F.col("good")).alias("good"),
        F.sum(F.col("n") * F.col("toxic")).alias("toxic"),
    )


def removal_steps(fails: np.ndarray, position: np.ndarray) -> np.ndarray:
    """The step (from 0) at which each order removes each set; the number of filters where it never does.

    ``fails`` says which filters (columns) a set (row) fails, ``position``
    where the filters (columns) stand in an order (row).
    """
    never = fails.shape[1]
    cost = np.where(fails, 0, never)
    return np.minimum((cost[:, None, :] + position[None, :, :]).min(axis=2), never)


def audit_orders(failures: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """For each part, order of ``filters`` and step: what the filter at that step removes, and what others did before.

    ``failures`` has the counts of count_failures, with one bit in ``failed``
    for each filter.  ``removed`` and ``redundant`` add up to all that fail the
    filter, ``unique_fails`` fail no other, and ``shapley`` is the filter's
    removals added up over all orders.  All orders are listed, so filters
    should be few.
    """
    size = len(filters)
    orders = np.array(list(permutations(range(size))))
    position = np.argsort(orders, axis=1)
    names = ["".join(filters[i] for i in order) for order in orders]

    def report(table: pa.Table):
        failed = table["failed"].to_numpy()
        weights = np.stack([table[c].to_numpy() for c in ("documents", "good", "toxic")], axis=1)
        fails = (failed[:, None] >> np.arange(size) & 1).astype(bool)
        lost = np.zeros((len(orders), size + 1, 3), dtype=np.int64)
        np.add.at(lost, (np.arange(len(orders)), removal_steps(fails, position)), weights[:, None, :])
        removed = lost[:, :size, 0]
        kept = weights[:, 0].sum() - np.cumsum(removed, axis=1)
        redundant = (fails * weights[:, :1]).sum(axis=0)[orders] - removed
        only = (fails * weights[:, :1])[fails.sum(axis=1) == 1].sum(axis=0)[orders]
        shapley = np.take_along_axis(removed, position, axis=1).sum(axis=0)[orders]
        columns = [kept, removed, redundant, only, lost[:, :size, 1], lost[:, :size, 2], shapley]
        part = table["part"][0].as_py()
        for order, rows in zip(names, np.stack(columns, axis=2).tolist()):
            yield from ((part, order, step, *row) for step, row in enumerate(rows, 1))

    return map_groups(failures, ["part"], report, REPORT)


def audit_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five filters over all documents by language, in all 120 orders."""
    documents, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    return audit_orders(count_failures(documents, labels))
