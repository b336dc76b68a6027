"""64-bit hashes of words and word n-grams, vectorised over the bytes of a text.

A word is a run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return.  All six are single bytes in UTF-8 and
never part of another character, so texts are handled as bytes throughout.
Hashes depend only on the words, not on the process or platform.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np

SEGMENT_BYTES = 1 << 20
_SPACE = re.compile(rb"[ \t-\r]")


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def constants(n: int, stream: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values; different streams are unrelated."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(stream << 40))


_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[list(b" \t\n\v\f\r")] = False
_BYTE_CODE = constants(256, 1)
_STEP = int(constants(1, 2)[0]) | 1
_POWERS = np.cumprod(np.full(256, _STEP, dtype=np.uint64))


class Words(NamedTuple):
    """The words of a text in order: their hashes and their lengths in code points."""

    codes: np.ndarray
    chars: np.ndarray


def _segments(text: bytes):
    """``text`` cut at white space into pieces of about SEGMENT_BYTES, so that scratch arrays stay small."""
    start = 0
    while len(text) - start > SEGMENT_BYTES:
        space = _SPACE.search(text, start + SEGMENT_BYTES)
        if space is None:
            break
        yield text[start : space.start()]
        start = space.start()
    yield text[start:] if start else text


def hash_words(text: bytes) -> Words:
    """Hash every word of a UTF-8 text."""
    codes, chars = [], []
    for segment in _segments(text):
        data = np.frombuffer(segment, dtype=np.uint8)
        inside = _IN_WORD[data]
        edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=np.int8(0), append=np.int8(0)))
        lengths = edges[1::2] - edges[::2]
        if not len(lengths):
            continue
        data = data[inside]
        first = np.cumsum(lengths) - lengths
        powers = _POWERS
        if lengths.max() > len(powers):
            powers = np.cumprod(np.full(lengths.max(), _STEP, dtype=np.uint64))
        place = np.arange(len(data)) - np.repeat(first, lengths)
        codes.append(mix(np.add.reduceat(_BYTE_CODE[data] * powers[place], first)))
        chars.append(np.add.reduceat((data & 0xC0) != 0x80, first, dtype=np.int64))
    if len(codes) == 1:
        return Words(codes[0], chars[0])
    if not codes:
        return Words(np.empty(0, np.uint64), np.empty(0, np.int64))
    return Words(np.concatenate(codes), np.concatenate(chars))


def hash_ngrams(codes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` consecutive words that start at each position; none when there are fewer."""
    count = max(0, len(codes) - n + 1)
    out = codes[:count].copy()
    for k in range(1, n):
        out *= np.uint64(_STEP)
        out += codes[k : k + count]
    return mix(out)


def hash_shingles(codes: np.ndarray, n: int) -> np.ndarray:
    """The distinct n-gram hashes of a text; a shorter text is one shingle, an empty one has none."""
    return np.unique(hash_ngrams(codes, min(n, len(codes)))) if len(codes) else codes


def cover(starts: np.ndarray, n: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a window of ``n`` words whose start is marked in ``starts``."""
    change = np.zeros(total + 1, dtype=np.int64)
    at = np.flatnonzero(starts)
    change[at] += 1
    np.subtract.at(change, at + n, 1)
    return np.cumsum(change[:-1]) > 0
