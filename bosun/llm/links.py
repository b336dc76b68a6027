"""Exact links between similar texts, verified inside the band keys that they share.

A text has one label for each of several bands, cut from its MinHash
signature, and meets only texts whose label begins alike in the same band.
The texts of such a key are compared on their exact shingle sets, in blocks, so
that a large key is many units of work.  A unit returns a count of links for
each text, never the pairs.  A pair that shares several keys is judged in the
first of them; a key with the same texts as an earlier one is left out whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bosun.llm.batches import map_groups, map_rows
from bosun.llm.hashing import hash_shingles, hash_words
from bosun.operators.components import connected_components
from bosun.sources.tables import cut_lineage

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BLOCK_SHINGLES = 40_000
SIMILARITY_STEPS = 20

VERIFIED = "text_id long, links long, root long, steps array<long>"


def shingles_of(text: bytes) -> np.ndarray:
    return hash_shingles(hash_words(text).codes, SHINGLE_WORDS)


class Bands(NamedTuple):
    """How signatures are cut: ``count`` labels of ``width`` bytes each."""

    count: int
    width: int

    def codes(self, labels: np.ndarray, length: int, bands: int) -> np.ndarray:
        """A number for the first ``length`` bytes of the first ``bands`` labels: equal exactly where these are."""
        cut = np.ascontiguousarray(labels.reshape(len(labels), self.count, self.width)[:, :bands, :length])
        cut = cut.view(f"V{length}")[:, :, 0]
        return np.stack([np.unique(c, return_inverse=True)[1] for c in cut.T], axis=1) if bands else np.empty((len(labels), 0), int)


class Corpus(NamedTuple):
    """Documents with a digest of their text, the digest of each doc_id, and every different text once."""

    documents: DataFrame
    one_each: DataFrame
    texts: DataFrame


def sign_documents(documents: DataFrame, sign: Callable[[np.ndarray], bytes]) -> Corpus:
    """Sign every text of ``documents`` (doc_id, text) by ``sign``, which gets its shingles.

    Missing texts count as empty.  A doc_id that repeats counts with one of
    its texts; rows without doc_id are left out.
    """
    text = F.coalesce("text", F.lit(""))
    documents = documents.filter("doc_id is not null").select(
        "doc_id", F.unhex(F.md5(text)).alias("digest"), text.alias("text")
    )

    def run(rows: Iterable[tuple]):
        for doc, digest, text in rows:
            shingles = shingles_of(text)
            yield doc, digest, len(shingles), sign(shingles) if len(shingles) else None

    signed = cut_lineage(map_rows(documents, run, "doc_id long, digest binary, size int, labels binary"), "signatures")
    one_each = signed.groupBy("doc_id").agg(F.min("digest").alias("digest"))
    texts = one_each.groupBy("digest").agg(F.min("doc_id").alias("text_id"), F.count("doc_id").alias("copies"))
    signatures = signed.select("doc_id", "digest", "size", "labels").dropDuplicates(["doc_id", "digest"])
    texts = texts.join(signatures.withColumnRenamed("doc_id", "text_id"), ["text_id", "digest"])
    return Corpus(documents, one_each, cut_lineage(texts, "texts"))


def shared_keys(texts: DataFrame, bands: Bands, length: int) -> DataFrame:
    """The keys that several texts share: (band, prefix, size, n, members), one for each different set of texts.

    ``members`` is a hash of the set.  Of keys with equal sets the one of the first band stays.
    """
    keys = _keys(texts, bands, length).groupBy("band", "prefix").agg(
        F.sum("size").alias("size"), F.count("text_id").alias("n"), F.bit_xor(F.xxhash64("text_id")).alias("members")
    )
    first = F.min(F.struct("band", "prefix", "size")).alias("key")
    return keys.filter("n > 1").groupBy("n", "members").agg(first).select("key.*", "n", "members")


def _keys(texts: DataFrame, bands: Bands, length: int) -> DataFrame:
    band = F.explode(F.sequence(F.lit(0), F.lit(bands.count - 1))).alias("band")
    keys = texts.filter("labels is not null").select("text_id", "size", "labels", band)
    return keys.select("text_id", "size", "band", F.substring("labels", F.col("band") * bands.width + 1, F.lit(length)).alias("prefix"))


def find_candidates(corpus: Corpus, bands: Bands, length: int) -> DataFrame:
    """The texts that share the first ``length`` bytes of a label with another: the columns of ``texts``, and ``text``.

    They are stored, so that whole texts are shuffled once, however often keys
    are cut anew.  The join is always a merge join, which has one plan at every size.
    """
    shared = shared_keys(corpus.texts, bands, length).select("band", "prefix")
    found = _keys(corpus.texts, bands, length).join(shared, ["band", "prefix"]).select("text_id").distinct()
    texts = corpus.documents.withColumnRenamed("doc_id", "text_id")
    found = corpus.texts.join(found, "text_id").hint("merge").join(texts, ["text_id", "digest"])
    return cut_lineage(found.dropDuplicates(["text_id", "digest"]), "candidates")


def verify(texts: DataFrame, keys: DataFrame, bands: Bands, length: int, judged: int | None = None) -> DataFrame:
    """The links of the candidate ``texts`` that share one of ``keys``, prefixes of ``length`` bytes.

    One row for each text with links in a unit of work: their number, copies
    included, the least text_id reached over them, and how many linked texts
    lie in each of SIMILARITY_STEPS steps from MIN_SIMILARITY to 1 (counted at
    one end of each pair).  Pairs that share a longer prefix of ``judged`` bytes in
    any band are left out.
    """
    blocks = F.ceil(F.col("size") / BLOCK_SHINGLES).cast("int")
    keys = keys.select("band", "prefix", blocks.alias("blocks"))
    places = _keys(texts, bands, length).join(keys, ["band", "prefix"]).groupBy("text_id")
    places = places.agg(F.collect_list(F.struct("band", "prefix", "blocks")).alias("places"))  # one for each band at most
    own = F.pmod(F.xxhash64("text_id"), "blocks").cast("int")
    dealt = (
        texts.join(places, "text_id")
        .select("text_id", "copies", "labels", "text", F.inline("places"))
        .withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("blocks", "other")
    )

    def run(table: pa.Table):
        table = table.combine_chunks()
        ids, copies, block = (table[c].to_numpy() for c in ("text_id", "copies", "block"))
        labels = np.frombuffer(b"".join(table["labels"].to_pylist()), np.uint8).reshape(len(ids), -1)
        met = bands.codes(labels, length, table["band"][0].as_py())
        if judged:
            met = np.hstack([met, bands.codes(labels, judged, bands.count)])
        sets = [shingles_of(t.as_buffer().to_pybytes()) for t in table["text"]]
        split = table["low"][0].as_py() != table["high"][0].as_py()
        links, roots, steps = count_links(ids, copies, sets, met, block if split else None)
        linked = links > 0
        return zip(ids[linked].tolist(), links[linked].tolist(), roots[linked].tolist(), steps[linked].tolist())

    return cut_lineage(map_groups(dealt, ["band", "prefix", "low", "high"], run, VERIFIED), "verified")


def count_links(ids, copies, sets, met, block=None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every set, the copies of the sets close to it, the least id reached over close sets, and their similarities.

    Pairs with an equal number in some column of ``met`` were judged
    elsewhere.  With ``block``, only pairs of different blocks are compared.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[codes] > 1  # a shingle of one text only is in no intersection
    held = np.add.reduceat(shared, np.cumsum(sizes) - sizes, dtype=np.int64)
    starts = np.cumsum(held) - held
    codes, marked = codes[shared], np.zeros(len(seen), dtype=bool)
    links, label = np.zeros(len(sets), dtype=np.int64), np.arange(len(sets))
    steps = np.zeros((len(sets), SIMILARITY_STEPS), dtype=np.int64)
    for i in range(len(sets) - 1):
        open_ = np.minimum(held[i], held[i + 1 :]) >= MIN_SIMILARITY * np.maximum(sizes[i], sizes[i + 1 :]) - 1e-9
        open_ &= ~(met[i + 1 :] == met[i]).any(axis=1)
        if block is not None:
            open_ &= block[i + 1 :] != block[i]
        others = np.flatnonzero(open_) + i + 1
        if not len(others):
            continue
        own = codes[starts[i] : starts[i] + held[i]]
        marked[own] = True
        lengths = held[others]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1]) + np.repeat(starts[others] - ends + lengths, lengths)
        both = np.add.reduceat(marked[codes[at]], ends - lengths, dtype=np.int64)
        marked[own] = False
        similarity = both / (sizes[i] + sizes[others] - both)
        near = similarity >= MIN_SIMILARITY - 1e-9
        close = others[near]
        if len(close):
            links[i] += copies[close].sum()
            links[close] += copies[i]
            step = ((similarity[near] - MIN_SIMILARITY) / (1 - MIN_SIMILARITY) * SIMILARITY_STEPS).astype(int)
            steps[i] += np.bincount(step.clip(0, SIMILARITY_STEPS - 1), minlength=SIMILARITY_STEPS)
            reached = np.unique(label[np.append(close, i)])
            if len(reached) > 1:
                label[np.isin(label, reached)] = reached[0]
    least = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(least, label, ids)
    return links, least[label], steps


def link_classes(corpus: Corpus, verified: DataFrame) -> DataFrame:
    """(doc_id, class_id, n_links, text_id) for each doc_id of the corpus, from the ``verified`` links of its texts.

    ``text_id`` is the least doc_id with exactly the same text, ``n_links``
    the number of other documents at MIN_SIMILARITY or more, copies
    included, and ``class_id`` the least doc_id reached over such links.
    """
    classes = connected_components(verified.select("text_id", "root")).toDF("text_id", "class_id")
    links = verified.groupBy("text_id").agg(F.sum("links").alias("links"))
    found = corpus.texts.select("text_id", "digest", "copies").join(classes.join(links, "text_id"), "text_id", "left")
    return corpus.one_each.join(found, "digest").select(
        "doc_id",
        F.coalesce("class_id", "text_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        "text_id",
    )
