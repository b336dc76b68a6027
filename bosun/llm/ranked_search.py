"""Ranked search for a set of queries: the best documents for each, by weighted term frequency.

Documents are read in blocks.  A block is a grid with the terms of the queries
as rows and its documents as columns; a cell holds the impact of a term on a
document.  The grid is stored as a treap over a quadtree: squares are divided
into four until single cells are left, empty squares are cut off, and every
square keeps the greatest impact inside it.

A query follows the paths of its terms' rows down the tree, all together, over
ranges of documents.  The greatest impacts along the paths bound what any
document of a range can score.  The ranges with the highest bounds are halved
first, and those that cannot reach the documents already found are dropped, so
most of a block is never looked at.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bosun.llm.batches import map_rows
from bosun.llm.hashing import hash_words
from bosun.sources.tables import cut_lineage

TOP = 20
BLOCK_TERMS = 1 << 21
QUERY_TERMS = 1 << 17  # terms of the queries that are answered in one pass over the documents
RANGES = 256  # ranges that each query halves at a time

RANKED = "item_id long, doc_id long, score long"
COUNTED = "code long, n long"

# Letters and digits of ASCII and all other characters are terms; A to Z become lower case, the rest white space.
_TERM_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)


def hash_terms(text: bytes | None) -> np.ndarray:
    """The hashes of all terms of a text in order."""
    return hash_words((text or b"").translate(_TERM_BYTES)).codes


class Corpus(NamedTuple):
    """What a score needs to know of all documents: those with a term, their terms, and documents by term."""

    documents: int
    terms: int
    frequency: np.ndarray

    def weights(self) -> np.ndarray:
        """The weight of each term: the rarer it is, the more it counts."""
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * n + 1))) for n in self.frequency.tolist()], dtype=np.int64)

    def impacts(self, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term adds to the score per unit of weight, given how often it occurs in a document of ``length`` terms."""
        norm = 75 + 25 * length * self.documents // max(self.terms, 1)
        return 1_000_000_000 * times // (1000 * times + 12 * norm)


def count_terms(documents: DataFrame, vocabulary: np.ndarray) -> Corpus:
    """Statistics of all ``documents`` (text) on the sorted term hashes ``vocabulary``."""

    def count(rows):
        found, terms, frequency = 0, 0, np.zeros(len(vocabulary), dtype=np.int64)
        for (text,) in rows:
            codes = hash_terms(text)
            found += len(codes) > 0
            terms += len(codes)
            frequency[np.unique(_places(codes, vocabulary))] += 1
        used = np.flatnonzero(frequency)
        yield from [(-1, found), (-2, terms), *zip(used.tolist(), frequency[used].tolist())]

    totals = map_rows(documents.select("text"), count, COUNTED).groupBy("code").agg(F.sum("n")).collect()
    totals = {code: n for code, n in totals}
    return Corpus(totals.get(-1, 0), totals.get(-2, 0), np.array([totals.get(i, 0) for i in range(len(vocabulary))], dtype=np.int64))


def _places(codes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """The places in the vocabulary of those terms that are in it."""
    place = np.minimum(np.searchsorted(vocabulary, codes), len(vocabulary) - 1)
    return place[vocabulary[place] == codes]


class Treap:
    """A grid of impacts as a quadtree of maxima; node 0 stands for every empty square.

    Nodes are numbered level by level, from squares as wide as the grid down
    to single cells, so the children of all nodes follow each other in the order
    of their parents.  A node needs only a mask of the children it has.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray, width: int):
        self.height = max(width - 1, 0).bit_length()
        squares, row = rows >> self.height, rows & ((1 << self.height) - 1)
        at = squares << 2 * self.height
        for bit in range(self.height):
            at |= (row >> bit & 1) << 2 * bit + 1 | (columns >> bit & 1) << 2 * bit
        order = np.argsort(at)
        at, best = at[order], impacts[order]
        masks, maxima = [np.zeros(len(at), dtype=np.uint8)], [best]
        for _ in range(self.height):
            first = np.flatnonzero(np.diff(at >> 2, prepend=-1))
            masks.append(np.bitwise_or.reduceat(np.left_shift(1, at & 3).astype(np.uint8), first))
            best = np.maximum.reduceat(best, first)
            maxima.append(best)
            at = at[first] >> 2
        self.roots = np.zeros(int(squares.max()) + 1, dtype=np.int64)
        self.roots[at] = np.arange(1, len(at) + 1)
        self.masks = np.concatenate([[0], *masks[::-1]]).astype(np.uint8)
        self.maxima = np.concatenate([[0], *maxima[::-1]])
        children = _ONES[self.masks]
        self.first = len(at) + 1 + np.cumsum(children) - children

    def root(self, rows: np.ndarray) -> np.ndarray:
        """The nodes at which the paths of ``rows`` start."""
        square = rows >> self.height
        return np.where(square < len(self.roots), self.roots[np.minimum(square, len(self.roots) - 1)], 0)

    def child(self, nodes: np.ndarray, quarter: np.ndarray) -> np.ndarray:
        """The child of each node in a quarter of its square: 2 for the later rows, plus 1 for the later columns."""
        masks = self.masks[nodes]
        return np.where(masks >> quarter & 1, self.first[nodes] + _ONES[masks & (1 << quarter) - 1], 0)


_ONES = np.array([bin(i).count("1") for i in range(256)], dtype=np.int64)


class Queries:
    """A set of queries, each a row of terms with their weights, and the best documents that a task found for them."""

    def __init__(self, items: list[tuple[int, dict[int, int]]], weights: np.ndarray, top: int):
        width = max([len(terms) for _, terms in items], default=0)
        self.ids, self.top = [i for i, _ in items], top
        self.rows, self.weights = np.zeros((2, len(items), width), dtype=np.int64)
        for i, (_, terms) in enumerate(items):
            rows = np.fromiter(terms, dtype=np.int64, count=len(terms))
            self.rows[i, : len(rows)] = rows
            self.weights[i, : len(rows)] = weights[rows] * np.fromiter(terms.values(), dtype=np.int64, count=len(terms))
        self.found = np.empty((0, 3), dtype=np.int64)  # query, document, score
        self.least = np.ones(len(items), dtype=np.int64)  # what a document must score to be among the best

    def search(self, treap: Treap, docs: np.ndarray) -> None:
        """Add the best documents of a block, whose columns are ``docs``."""
        query = np.arange(len(self.ids))
        nodes = treap.root(self.rows)
        level, start = np.full(len(query), treap.height), np.zeros(len(query), dtype=np.int64)
        bound = (treap.maxima[nodes] * self.weights).sum(axis=1)
        while True:
            reach = bound >= self.least[query]
            done = reach & (level == 0)
            if done.any():
                self._add(query[done], docs[start[done]], bound[done])
                reach = (level > 0) & (bound >= self.least[query])
            query, level, start, bound, nodes = (x[reach] for x in (query, level, start, bound, nodes))
            if not len(query):
                return
            order = np.lexsort((-bound, query))
            ahead = np.arange(len(query)) - np.searchsorted(query[order], query[order])
            now = np.zeros(len(query), dtype=bool)
            now[order[ahead < RANGES]] = True
            lower = level[now] - 1
            row_half = (self.rows[query[now]] >> lower[:, None] & 1) * 2
            halves = [(query[~now], level[~now], start[~now], bound[~now], nodes[~now])]
            for half in (0, 1):
                below = treap.child(nodes[now], row_half + half)
                best = (treap.maxima[below] * self.weights[query[now]]).sum(axis=1)
                halves.append((query[now], lower, start[now] + (half << lower), best, below))
            query, level, start, bound, nodes = (np.concatenate(x) for x in zip(*halves))

    def _add(self, query: np.ndarray, docs: np.ndarray, scores: np.ndarray) -> None:
        found = np.concatenate([self.found, np.stack([query, docs, scores], axis=1)])
        found = found[np.lexsort((found[:, 1], -found[:, 2], found[:, 0]))]
        place = np.arange(len(found)) - np.searchsorted(found[:, 0], found[:, 0])
        self.found = found[place < self.top]
        last = found[place == self.top - 1]
        self.least[last[:, 0]] = last[:, 2]

    def results(self) -> Iterator[tuple]:
        for query, doc, score in self.found.tolist():
            yield self.ids[query], doc, score


def _blocks(texts, vocabulary: np.ndarray, row_of: np.ndarray, corpus: Corpus) -> Iterator[tuple[Treap, np.ndarray]]:
    """The documents of a partition as treaps with the doc_ids of their columns; ``row_of`` places the vocabulary."""
    docs, lengths, held, size = [], [], [], 0

    def build():
        keys, times = np.unique(np.concatenate(held), return_counts=True)
        terms, columns = keys >> 32, keys & 0xFFFFFFFF
        length = np.array(lengths)
        # texts of one language and of like length get like impacts, so they stand together
        leading = np.zeros(len(docs), dtype=np.int64)
        np.maximum.at(leading, columns, times << 32 | terms)
        order = np.lexsort((length, leading & 0xFFFFFFFF))
        column = np.argsort(order)[columns]
        return Treap(terms, column, corpus.impacts(times, length[columns]), len(docs)), np.array(docs, dtype=np.int64)[order]

    for doc, text in texts:
        codes = hash_terms(text)
        terms = row_of[_places(codes, vocabulary)]
        if len(terms):
            held.append(terms << 32 | len(docs))
            docs.append(doc)
            lengths.append(len(codes))
            size += len(terms)
        if size >= BLOCK_TERMS:
            yield build()
            docs, lengths, held, size = [], [], [], 0
    if docs:
        yield build()


def _passes(items: DataFrame) -> Iterator[list[tuple[int, Counter]]]:
    """The queries as counted term hashes, in lists of about QUERY_TERMS terms."""
    texts = F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text")
    held, size = [], 0
    for item, text in items.groupBy("item_id").agg(texts).toLocalIterator():
        terms = Counter(hash_terms(text.encode()).tolist())
        if terms:
            held.append((item, terms))
            size += len(terms)
        if size >= QUERY_TERMS:
            yield held
            held, size = [], 0
    if held:
        yield held


def rank_documents(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each of ``items`` (item_id, text): (item_id, rank, doc_id, score).

    Only scores above 0 count, and equal scores are ranked by doc_id.  Missing
    and empty texts have no terms and match nothing.  Different texts of one
    item_id are one query.  Rows of ``documents`` (doc_id, text) that repeat
    are ranked each; rows without doc_id are not ranked but count as
    documents.  A query set of any size is answered in passes of bounded size.
    """
    documents = documents.select("doc_id", "text")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    schema = "item_id long, rank int, doc_id long, score long"
    ranked = documents.sparkSession.createDataFrame([], schema)
    for queries in _passes(items):
        vocabulary = np.unique(np.array([code for _, terms in queries for code in terms], dtype=np.uint64))
        corpus = count_terms(documents, vocabulary)
        # rare terms stand together: their squares are mostly empty, and bounds stay close to the scores
        order = np.argsort(corpus.frequency, kind="stable")
        row_of = np.argsort(order)
        row = dict(zip(vocabulary.tolist(), row_of.tolist()))
        rows = [(item, {row[code]: n for code, n in terms.items()}) for item, terms in queries]

        def search(texts, vocabulary=vocabulary, row_of=row_of, corpus=corpus, rows=rows, weights=corpus.weights()[order]):
            state = Queries(rows, weights, top)
            for treap, docs in _blocks(texts, vocabulary, row_of, corpus):
                state.search(treap, docs)
            return state.results()

        found = map_rows(documents.filter("doc_id is not null"), search, RANKED)
        found = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
        ranked = ranked.union(cut_lineage(found.select("item_id", "rank", "doc_id", "score"), "ranked"))
    return ranked


def rank_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best documents for every benchmark item, to see which of them the corpus holds."""
    documents, items = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return rank_documents(documents, items)
