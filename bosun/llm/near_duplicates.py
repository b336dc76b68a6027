"""Similarity join of documents on word n-grams: every text with all others of Jaccard similarity 0.8 or more.

Candidates come from a MinHash LSH forest.  A text has one label in each of
TREES prefix tries, a sequence of shingle minima.  The whole label is matched
first, which finds close pairs and few others.  The similarities of the pairs
found tell how many links a shorter prefix would add, and the match is shortened
until the target recall is expected.  All candidates are verified on their exact
shingle sets, trie node by trie node.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bosun.llm.fingerprints import minima
from bosun.llm.links import (
    MIN_SIMILARITY,
    SIMILARITY_STEPS,
    Bands,
    find_candidates,
    link_classes,
    shared_keys,
    sign_documents,
    verify,
)
from bosun.sources.tables import cut_lineage

TARGET_RECALL = 0.9995
TREES = 20
LABEL_LENGTH = 6
MINIMUM_BYTES = 2
FOREST = Bands(TREES, LABEL_LENGTH * MINIMUM_BYTES)


def matched_prefix(found: list[int], target: float = TARGET_RECALL) -> int:
    """The longest label prefix expected to find ``target`` of all links, given those ``found`` by whole labels.

    ``found`` counts them by steps of similarity.  Each stands for as many
    links as whole labels find one of.  One link at the least similarity is
    taken for granted, so that a corpus in which nothing was found is
    searched as if its links were hard to find.
    """
    similarity = MIN_SIMILARITY + (1 - MIN_SIMILARITY) * np.arange(SIMILARITY_STEPS) / SIMILARITY_STEPS

    def chance(length: int) -> np.ndarray:
        return 1 - (1 - similarity**length) ** TREES

    there = np.array(found) / chance(LABEL_LENGTH)
    there[0] += 1
    length = LABEL_LENGTH
    while length > 1 and (there * chance(length)).sum() < target * there.sum():
        length -= 1
    return length


def _label(shingles: np.ndarray) -> bytes:
    return minima(shingles, TREES * LABEL_LENGTH, bits=8 * MINIMUM_BYTES).astype(np.uint16).tobytes()


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, class_id, n_links, text_id) for each doc_id of ``documents`` (doc_id, text).

    ``text_id`` is the least doc_id with exactly the same text, ``n_links``
    the number of other documents at MIN_SIMILARITY or more, copies
    included, and ``class_id`` the least doc_id that is reached over such
    links.  Missing texts count as empty; texts without words are linked to
    equal texts only.  A doc_id that repeats is one document and counts with
    one of its texts; rows without doc_id are left out.
    """
    corpus = sign_documents(documents, _label)
    whole = FOREST.width
    shortest = MINIMUM_BYTES * matched_prefix([0] * SIMILARITY_STEPS)  # no links found ask for more
    texts = find_candidates(corpus, FOREST, shortest)
    keys = cut_lineage(shared_keys(texts, FOREST, whole), "keys")
    verified = verify(texts, keys, FOREST, whole)
    steps = verified.agg(*[F.coalesce(F.sum(F.col("steps")[i]), F.lit(0)) for i in range(SIMILARITY_STEPS)]).first()
    prefix = MINIMUM_BYTES * matched_prefix(list(steps))
    if prefix < whole:
        more = shared_keys(texts, FOREST, prefix).join(keys, ["n", "members"], "left_anti")
        verified = verified.union(verify(texts, cut_lineage(more, "keys"), FOREST, prefix, judged=whole))
    return link_classes(corpus, verified)


def join_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class and number of links of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with the least doc_id of each class of near duplicates only; rows without doc_id stay.

    A class holds all documents that are linked directly or through others.
    """
    spare = near_duplicates(documents).filter("doc_id <> class_id").select("doc_id")
    return documents.join(cut_lineage(spare, "spare"), "doc_id", "left_anti").select(*documents.columns)
