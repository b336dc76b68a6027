"""Removal of passages that an earlier document already holds, found with suffix trees.

The suffix tree of a corpus (every text read from every word on) is far too
large for one machine, but its branches are independent.  Suffixes are dealt
into groups by their first words: one word where few suffixes start with it,
two or more where it starts many, so that every group fits into memory.  A
group is then built on its own as sorted leaves, in which the suffixes below
one internal node are neighbours.

Only nodes at a depth of WINDOW words and more matter, because shorter
repeats are ordinary language.  A leaf is therefore kept as a 64-bit code of
its first WINDOW words, and equal codes are the node.  Consecutive leaves of a
document below such nodes join up to the maximal repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bosun.llm.batches import map_groups, map_rows
from bosun.llm.hashing import cover, hash_ngrams, hash_words

WINDOW = 13
MAX_PREFIX = 4
PREFIX_BINS = 4096
BATCH_WORDS = 1 << 21
GROUP_SUFFIXES = 1 << 19
PRIME, FACTOR = 2**31 - 1, 48271  # of the "minimal standard" congruential generator

LEAVES = "branch int, codes binary, docs binary, places binary"
REPEATS = "bucket int, docs binary, places binary"
CLEANED = "doc_id long, n_words long, n_removed long, passages array<array<int>>, text string"


def _pack(values: np.ndarray) -> bytes:
    """Integers as planes of equal bytes, which compress well in a shuffle when the values are small or sorted."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def count_prefixes(documents: DataFrame) -> np.ndarray:
    """How many suffixes start with a prefix of 1 to MAX_PREFIX words, by prefix length and hash bin."""

    def count(rows):
        counts = np.zeros((MAX_PREFIX, PREFIX_BINS), dtype=np.int64)
        for (text,) in rows:
            codes = hash_words(text or b"").codes
            for length in range(MAX_PREFIX):
                bins = hash_ngrams(codes, length + 1) % np.uint64(PREFIX_BINS)
                counts[length] += np.bincount(bins.astype(np.int64), minlength=PREFIX_BINS)
        yield from ((i, int(n)) for i, n in enumerate(counts.ravel()))

    counts = np.zeros(MAX_PREFIX * PREFIX_BINS, dtype=np.int64)
    for i, n in map_rows(documents.select("text"), count, "bin int, n long").groupBy("bin").agg(F.sum("n")).collect():
        counts[i] = n
    return counts.reshape(MAX_PREFIX, PREFIX_BINS)


def choose_branch(codes: np.ndarray, crowded: np.ndarray, branches: int) -> np.ndarray:
    """The group of every suffix of WINDOW words or more, by the shortest prefix that is not crowded."""
    count = max(0, len(codes) - WINDOW + 1)
    prefix = hash_ngrams(codes, 1)[:count]
    for length in range(1, MAX_PREFIX):
        longer = crowded[length - 1][(prefix % np.uint64(PREFIX_BINS)).astype(np.int64)]
        if not longer.any():
            break
        prefix = np.where(longer, hash_ngrams(codes, length + 1)[:count], prefix)
    return (prefix >> np.uint64(20)) % np.uint64(branches)


def _leaves(rows, crowded: np.ndarray, groups: int) -> Iterator[tuple]:
    """Deal the suffixes of many documents into branches, one packed row for each branch and batch.

    Where documents of the batch share a node, only its least document is
    sent on; the others are known to repeat it and go to their bucket,
    written as a branch below zero.
    """
    held, words = [], 0
    for doc, text in rows:
        codes = hash_words(text).codes
        if len(codes) >= WINDOW:
            held.append((doc, codes))
            words += len(codes)
        if words >= BATCH_WORDS:
            yield from _deal(held, crowded, groups)
            held, words = [], 0
    if held:
        yield from _deal(held, crowded, groups)


def _deal(held, crowded, groups):
    held.sort(key=lambda x: x[0])
    codes = np.concatenate([hash_ngrams(c, WINDOW) for _, c in held]) >> np.uint64(8)
    branch = np.concatenate([choose_branch(c, crowded, groups) for _, c in held]).astype(np.int32)
    counts = [len(c) - WINDOW + 1 for _, c in held]
    docs = np.repeat(np.array([d for d, _ in held], dtype=np.int64), counts)
    places = np.concatenate([np.arange(n) for n in counts])
    order = np.argsort(codes, kind="stable")
    if groups <= 1 << 16:
        order = order[np.argsort(branch[order].astype(np.uint16), kind="stable")]
    else:
        order = order[np.argsort(branch[order], kind="stable")]
    codes, branch, docs, places = codes[order], branch[order], docs[order], places[order]
    first = np.flatnonzero(np.append(True, (codes[1:] != codes[:-1]) | (branch[1:] != branch[:-1])))
    least = np.repeat(docs[first], np.diff(np.append(first, len(codes))))
    later = docs > least
    yield from ((-1 - bucket, None, *found) for bucket, *found in _by_bucket(docs[later], places[later], groups))
    kept = docs == least
    codes, branch, docs, places = codes[kept], branch[kept], docs[kept], places[kept]
    cuts = np.flatnonzero(np.append(True, branch[1:] != branch[:-1])).tolist()
    for start, end in zip(cuts, [*cuts[1:], len(codes)]):
        steps = np.diff(codes[start:end], prepend=np.uint64(0))
        yield int(branch[start]), _pack(steps), _pack(docs[start:end]), _pack(places[start:end])


def _by_bucket(docs: np.ndarray, places: np.ndarray, buckets: int) -> Iterator[tuple]:
    """Repeats as one packed row for each bucket of documents, in order of document and place."""
    bucket = docs % PRIME * FACTOR % PRIME % buckets
    order = np.lexsort((places, docs, bucket))
    docs, places, bucket = docs[order], places[order], bucket[order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1)).tolist()
    for start, end in zip(cuts, [*cuts[1:], len(docs)]):
        yield int(bucket[start]), *(_pack(np.diff(x[start:end], prepend=0)) for x in (docs, places))


def _bucket(doc_id: str, text: str, buckets: int) -> Column:
    """The bucket of a document, as in _by_bucket; those without id have no repeats and spread by text."""
    key = F.pmod(F.coalesce(doc_id, F.xxhash64(text)), F.lit(PRIME))
    return (key * FACTOR % PRIME % buckets).cast("int")


def _grow_branch(table: pa.Table, buckets: int) -> Iterator[tuple]:
    """Build one group of suffixes and return those below a node that also holds a smaller document."""
    branch = table["branch"][0].as_py()
    if branch < 0:
        yield from ((-1 - branch, *found) for found in zip(table["docs"].to_pylist(), table["places"].to_pylist()))
        return
    codes = np.concatenate([np.cumsum(_unpack(x), dtype=np.uint64) for x in table["codes"].to_pylist()])
    docs = np.concatenate([_unpack(x).view(np.int64) for x in table["docs"].to_pylist()])
    places = np.concatenate([_unpack(x).view(np.int64) for x in table["places"].to_pylist()])
    order = np.argsort(codes, kind="stable")
    codes, docs, places = codes[order], docs[order], places[order]
    nodes = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    later = docs > np.repeat(np.minimum.reduceat(docs, nodes), np.diff(np.append(nodes, len(codes))))
    yield from _by_bucket(docs[later], places[later], buckets)


def find_repeats(documents: DataFrame, counts: np.ndarray, groups: int) -> DataFrame:
    """Where windows of WINDOW words begin that also begin in a document with a smaller doc_id.

    Returns packed rows (bucket, docs, places), several for each of ``groups``
    buckets of documents.  ``counts`` are those of count_prefixes.  Missing
    and short texts and rows without doc_id have none; rows that repeat a
    doc_id are one document.
    """
    documents = documents.select("doc_id", "text").filter("doc_id is not null and text is not null")
    crowded = counts > GROUP_SUFFIXES // 16
    leaves = map_rows(documents, lambda rows: _leaves(rows, crowded, groups), LEAVES)
    return map_groups(leaves, ["branch"], lambda table: _grow_branch(table, groups), REPEATS)


def _merge(packed: list[tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """All repeats of a bucket as documents in order and the places in them."""
    if not packed:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    docs, places = (np.concatenate([np.cumsum(_unpack(x).view(np.int64)) for x in part]) for part in zip(*packed))
    order = np.argsort(docs, kind="stable")
    return docs[order], places[order]


def _clean(rows):
    """Remove repeats from texts; each bucket's packed repeats come before its texts."""
    current, packed, found = None, [], None
    for bucket, _, doc, text, docs, places in rows:
        if bucket != current:
            current, packed, found = bucket, [], None
        if docs is not None:
            packed.append((docs, places))
            continue
        if found is None:
            found, packed = _merge(packed), []
        words = (text or b"").split()
        passages, removed = [], 0
        if doc is not None:
            first, end = (np.searchsorted(found[0], doc, side) for side in ("left", "right"))
            starts = found[1][first:end]
            if len(starts):
                marks = np.zeros(len(words), dtype=bool)
                marks[starts[starts + WINDOW <= len(words)]] = True
                covered = cover(marks, WINDOW, len(words))
                edges = np.flatnonzero(np.diff(covered.view(np.int8), prepend=np.int8(0), append=np.int8(0)))
                passages, removed = edges.reshape(-1, 2).tolist(), int(covered.sum())
                words = [w for w, gone in zip(words, covered.tolist()) if not gone]
        yield doc, len(words) + removed, removed, passages, b" ".join(words).decode()


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Every document without the passages that an earlier one holds.

    Returns one row per row of ``documents`` (doc_id, text): n_words and
    n_removed, the removed passages as [first word, end), and the words left,
    joined by single spaces.  Empty and missing texts give an empty text.
    """
    documents = documents.select("doc_id", "text")
    counts = count_prefixes(documents)
    groups = int(counts[0].sum() // GROUP_SUFFIXES) + 1
    texts = documents.select(_bucket("doc_id", "text", groups).alias("bucket"), F.lit(True).alias("is_text"), "doc_id", "text")
    repeats = find_repeats(documents, counts, groups).withColumn("is_text", F.lit(False))
    rows = texts.unionByName(repeats, allowMissingColumns=True).repartition("bucket").sortWithinPartitions("bucket", "is_text")
    return map_rows(rows, _clean, CLEANED)


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its repeated words counted and a digest of the words kept."""
    cleaned = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "passages")
