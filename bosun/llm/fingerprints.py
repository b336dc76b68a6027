"""Document fingerprints: MinHash signatures of word shingles, and near copies found through their bands.

A fingerprint keeps, for each of several random hash functions, eight bits of
the smallest value over the shingles (runs of five words) of a text.  The
share of places in which two fingerprints agree estimates the Jaccard
similarity of the shingle sets, so texts are compared without reading them
again.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bosun.llm.batches import map_rows
from bosun.llm.hashing import constants
from bosun.llm.links import Bands, find_candidates, link_classes, shared_keys, shingles_of, sign_documents, verify

PERMUTATIONS = 128
BAND_ROWS = 4
_CHUNK = 512


def minima(shingles: np.ndarray, permutations: int, bits: int) -> np.ndarray:
    """For each universal hash ``a * x + b`` (modulo 2**32), ``bits`` bits of its least value over the shingles.

    A text without words has no shingle; it counts as holding the largest value.
    """
    a, b = (constants(permutations, stream).astype(np.uint32)[:, None] for stream in (3, 4))
    a |= np.uint32(1)
    shingles = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(permutations, np.iinfo(np.uint32).max, dtype=np.uint32)
    hashed = np.empty((permutations, min(_CHUNK, len(shingles))), dtype=np.uint32)
    for start in range(0, len(shingles), _CHUNK):
        part = shingles[start : start + _CHUNK]
        out = hashed[:, : len(part)]
        np.multiply(part, a, out=out)
        np.add(out, b, out=out)
        np.minimum(least, out.min(axis=1), out=least)
    return (least * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)


def _signature(shingles: np.ndarray) -> bytes:
    return minima(shingles, PERMUTATIONS, bits=8).astype(np.uint8).tobytes()


def fingerprint(text: bytes | None) -> str:
    """The fingerprint of a text in hexadecimal; equal texts have equal ones, a missing text counts as empty."""
    return _signature(shingles_of(text or b"")).hex()


def likeness(one: Column, other: Column) -> Column:
    """Estimated similarity of two fingerprints, from 0 to 1: their share of equal places less what chance gives."""
    places = F.sequence(F.lit(0), F.lit(PERMUTATIONS - 1))
    equal = F.size(F.filter(places, lambda i: F.substring(one, 2 * i + 1, F.lit(2)) == F.substring(other, 2 * i + 1, F.lit(2))))
    return F.greatest(F.lit(0.0), (equal / PERMUTATIONS - 1 / 256) / (1 - 1 / 256))


def add_fingerprints(texts: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Replace each text column named in ``columns`` by its fingerprint, under the name it maps to.

    Works on every row, repeated ones included; the other columns are kept.
    """
    at = [texts.columns.index(c) for c in columns]
    other = [i for i in range(len(texts.columns)) if i not in at]
    ddl = ", ".join(
        [f"`{texts.columns[i]}` {texts.schema[i].dataType.simpleString()}" for i in other]
        + [f"`{name}` string" for name in columns.values()]
    )

    def run(rows):
        remembered = lru_cache(maxsize=8)(fingerprint)
        for row in rows:
            yield (*[row[i] for i in other], *[remembered(row[i]) for i in at])

    return map_rows(texts, run, ddl)


def near_copies(documents: DataFrame) -> DataFrame:
    """The near copies of every document: (doc_id, class_id, n_links, text_id).

    Texts meet where their fingerprints share a band of BAND_ROWS places, and
    are verified by the exact Jaccard similarity of their shingles.
    ``n_links`` counts the other documents at a similarity of 0.8 or more,
    copies included; ``class_id`` is the least doc_id reached over such links,
    ``text_id`` the least with exactly the same text.  Rows without doc_id are
    left out, texts without words match equal texts only, and rows that repeat
    a doc_id count once.
    """
    corpus = sign_documents(documents, _signature)
    bands = Bands(PERMUTATIONS // BAND_ROWS, BAND_ROWS)
    texts = find_candidates(corpus, bands, BAND_ROWS)
    return link_classes(corpus, verify(texts, shared_keys(texts, bands, BAND_ROWS), bands, BAND_ROWS))
