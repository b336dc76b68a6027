"""Secrets in texts: three fixed patterns, and a conditional random field that finds what looks like them.

The patterns find assigned credentials, cloud access keys and long hexadecimal
strings.  They also label a bounded sample of the texts, from which a
linear-chain conditional random field learns to tag words as the beginning of
a secret, its inside, or outside of any.  Its features are the shape of a
word, the words around it and the kind of text it stands in.  The field is
decoded (Viterbi) over all words of every text, in overlapping pieces, and adds
the secrets that no pattern found.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bosun.llm.batches import map_rows

TRAINING_TEXTS = 5000
MIN_LENGTH = 8
CONTEXT = 3
WINDOWS_EACH = 2  # training windows of a text around secrets, around words with a digit, and around other long words
PIECE, OVERLAP = 64, 8
BATCH_CHARS = 1 << 20
KNOWN_WORDS = 200_000
REPLACEMENT = "[secret]"

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "learned")

FOUND = "doc_id long, n_assign long, n_access long, n_hex long, base_spans string, spans string"

_WORD = re.compile(r"[\w+/.-]+|[^\w\s]")
_OUTSIDE, _BEGIN, _INSIDE = range(3)
_PAD = [""] * (CONTEXT + 2)


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def match_patterns(text: str) -> list[Span]:
    """Matches of the fixed patterns in order of position, as code points with exclusive ends."""
    spans = []
    lower = text.lower()
    if any(hint in lower for hint in ASSIGN_HINTS):
        spans += [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_LENGTH]
    if "AKIA" in text:
        spans += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def _kind(char: str) -> str:
    for name, test in (("9", "[0-9]"), ("a", "[g-z]"), ("f", "[a-f]"), ("A", "[G-Z]"), ("F", "[A-F]"), (".", "[+/_.=-]")):
        if re.match(test, char):
            return name
    return ""


_KINDS = {chr(i): _kind(chr(i)) for i in range(128)}


def _name(word: str) -> str:
    return word.lower() if len(word) < 12 else ""


def _own_features(word: str) -> list[str]:
    """What a word is made of, how long it is, and how many different characters it has."""
    chars = set(word)
    shape = "".join(sorted({_KINDS.get(c, "é") for c in chars})) or word
    return [f"shape {shape}", f"length {min(len(word), 64).bit_length()}", f"letters {len(chars) // 4}"]


def word_features(words: list[str], i: int, setting: str) -> list[str]:
    """Features of word ``i``, which has two words before it and one after."""
    return [
        *_own_features(words[i]),
        f"before {_name(words[i - 1])}",
        f"after {_name(words[i + 1])}",
        f"second before {_name(words[i - 2])}",
        f"text {setting} {len(words[i]) >= MIN_LENGTH}",
    ]


def text_setting(text: str) -> str:
    """Features of the whole text: how much of it is signs and digits, in steps, and whether it assigns values."""
    signs = len(re.findall(r"[0-9#$%&*<>{}=;]", text))
    return f"{(100 * signs // (len(text) + 1)).bit_length()} {'=' in text}"


class Field:
    """A linear-chain conditional random field over windows of equal length."""

    def __init__(self, examples: list[tuple[list[list[str]], list[int]]], steps: int = 150, rate: float = 0.3):
        """Fit by gradient ascent on the likelihood of all examples; without any, everything is outside."""
        names = sorted({f for features, _ in examples for word in features for f in word})
        self.index = {name: i + 1 for i, name in enumerate(names)}  # 0: never seen in training
        self.weights, self.moves = np.zeros((len(names) + 1, 3)), np.zeros((3, 3))
        if not examples:
            self.weights[0, _OUTSIDE] = 1.0
            return
        features, tags = self.encode([f for f, _ in examples]), np.array([t for _, t in examples])
        count, length = tags.shape
        truth = np.eye(3)[tags]
        seen = np.zeros_like(self.weights)
        pull = np.zeros_like(self.moves)
        for _ in range(steps):
            scores = sum(self.weights[features[:, :, k]] for k in range(features.shape[2]))
            forward, backward = np.zeros_like(scores), np.zeros_like(scores)
            forward[:, 0] = scores[:, 0]
            for t in range(1, length):
                forward[:, t] = scores[:, t] + _log_sum(forward[:, t - 1, :, None] + self.moves, 1)
                b = length - 1 - t
                backward[:, b] = _log_sum(self.moves + (scores[:, b + 1] + backward[:, b + 1])[:, None, :], 2)
            total = _log_sum(forward[:, -1], 1)[:, None]
            miss = truth - np.exp(forward + backward - total[:, :, None])
            spread = np.repeat(miss.reshape(-1, 3), features.shape[2], axis=0)
            slope = np.stack([np.bincount(features.ravel(), spread[:, k], len(self.weights)) for k in range(3)], axis=1)
            turns = np.zeros((3, 3))
            for t in range(1, length):
                joint = forward[:, t - 1, :, None] + self.moves + (scores[:, t] + backward[:, t])[:, None, :]
                turns += truth[:, t - 1].T @ truth[:, t] - np.exp(joint - total[:, :, None]).sum(axis=0)
            slope = slope / count - 1e-4 * self.weights
            turns = turns / count - 1e-4 * self.moves
            seen += slope**2
            pull += turns**2
            self.weights += rate * slope / np.sqrt(seen + 1e-8)
            self.moves += rate * turns / np.sqrt(pull + 1e-8)

    def encode(self, windows: list[list[list[str]]]) -> np.ndarray:
        return np.array([[[self.index.get(f, 0) for f in word] for word in w] for w in windows])

    def tag(self, scores: np.ndarray) -> np.ndarray:
        """The most probable tags (Viterbi) of a row of words, given the score of each tag for each word.

        The row is cut into pieces of PIECE words, each decoded with OVERLAP more words on either side.
        """
        count = -(-len(scores) // PIECE)
        padded = np.zeros((count * PIECE + 2 * OVERLAP, 3))
        padded[OVERLAP : OVERLAP + len(scores)] = scores
        steps = padded[np.arange(PIECE + 2 * OVERLAP)[:, None] + PIECE * np.arange(count)]
        best, back = steps[0], []
        for step in steps[1:]:
            ways = best[:, :, None] + self.moves
            back.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + step
        tags, every = [best.argmax(axis=1)], np.arange(count)
        for step in reversed(back):
            tags.append(step[every, tags[-1]])
        return np.array(tags[::-1])[OVERLAP:-OVERLAP].T.ravel()[: len(scores)]


class WordScores(dict):
    """Places of words in a table of the features that each gives to itself and to the words around it."""

    def __init__(self, field: Field):
        self.field, self.table = field, np.zeros((1024, 7), dtype=np.int32)

    def __missing__(self, word: str) -> int:
        place, name, index = len(self), _name(word), self.field.index
        if place == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        features = [*_own_features(word), f"before {name}", f"second before {name}", f"after {name}"]
        self.table[place] = [*[index.get(f, 0) for f in features], len(word) >= MIN_LENGTH]
        self[word] = place
        return place

    def score(self, texts: list[list[str]], settings: list[str]) -> np.ndarray:
        """The score of each tag for each word of ``texts``, which begin and end with empty words."""
        if len(self) > KNOWN_WORDS:
            self.clear()
        at = np.array([self[w] for words in texts for w in words])
        *own, before, second, after, is_long = self.table[at].T
        kinds = np.array([[self.field.index.get(f"text {s} {long}", 0) for long in (False, True)] for s in settings])
        kind = kinds[np.repeat(np.arange(len(texts)), [len(words) for words in texts]), is_long]
        features = [*own, np.roll(before, 1), np.roll(second, 2), np.roll(after, -1), kind]
        return sum(self.field.weights[f] for f in features)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def _examples(rows) -> Iterator[tuple]:
    """Windows around long words, tagged by the fixed patterns; of each kind of word no more than WINDOWS_EACH a text."""
    for (text,) in rows:
        text = (text or b"").decode()
        known, setting = match_patterns(text), text_setting(text)
        found = list(_WORD.finditer(text))
        words = [*_PAD, *[m[0] for m in found], *_PAD]
        tags, last = [_OUTSIDE] * len(words), None
        kinds: tuple[list[int], ...] = ([], [], [])
        at = 0
        for i, m in enumerate(found, len(_PAD)):
            while at < len(known) and known[at].end <= m.start():
                at += 1
            is_long = len(m[0]) >= MIN_LENGTH
            hit = next((s for s in known[at : at + 3] if s.start <= m.start() and m.end() <= s.end), None) if is_long else None
            if hit:
                tags[i] = _INSIDE if hit == last else _BEGIN
            last = hit
            if is_long:
                kinds[0 if hit else 1 if re.search("[0-9]", m[0]) else 2].append(i)
        for places in kinds:
            for i in sorted(places, key=lambda i: (zlib.crc32(words[i].encode()), i))[:WINDOWS_EACH]:
                near = range(i - CONTEXT, i + CONTEXT + 1)
                yield [word_features(words, k, setting) for k in near], [tags[k] for k in near]


def train(documents: DataFrame) -> Field:
    """Fit the field on at most TRAINING_TEXTS different texts, chosen by a hash so that every run takes the same."""
    texts = documents.select("text", F.xxhash64("text").alias("hash"))
    chosen = texts.select("hash").distinct().orderBy("hash").limit(TRAINING_TEXTS)
    sample = texts.join(F.broadcast(chosen), "hash").groupBy("hash").agg(F.min("text").alias("text")).orderBy("hash")
    found = map_rows(sample.select("text"), _examples, "features array<array<string>>, tags array<int>")
    return Field([(r.features, r.tags) for r in found.collect()])


def find_secrets(text: str, field: Field) -> list[Span]:
    """All secrets of a text: what the patterns match and, elsewhere, what the field tags."""
    return _find_all([text], WordScores(field))[0]


def _find_all(texts: list[str], scores: WordScores) -> list[list[Span]]:
    words = [[*_PAD, *_WORD.findall(text), *_PAD] for text in texts]
    tags = scores.field.tag(scores.score(words, [text_setting(text) for text in texts]))
    found, end = [], 0
    for text, own in zip(texts, words):
        start, end = end, end + len(own)
        spans = match_patterns(text)
        own_tags = tags[start + len(_PAD) : end - len(_PAD)]
        found.append(sorted([*spans, *_learned(text, own_tags, spans)]) if own_tags.any() else spans)
    return found


def _learned(text: str, tags: np.ndarray, spans: list[Span]) -> Iterator[Span]:
    """Runs of tagged words with a long one among them, outside of ``spans``; signs that fill up a key belong to it."""
    runs: list[list[int]] = []
    last = None
    for i, (m, tag) in enumerate(zip(_WORD.finditer(text), tags.tolist())):
        if tag == _OUTSIDE or any(s.start < m.end() and m.start() < s.end for s in spans):
            continue
        is_long = len(m[0]) >= MIN_LENGTH
        if tag == _INSIDE and last == i - 1:
            runs[-1][1:] = m.end(), runs[-1][2] or is_long
        else:
            runs.append([m.start(), m.end(), is_long])
        last = i
    for start, end, is_long in runs:
        if is_long:
            while text[end : end + 1] == "=":
                end += 1
            yield Span(start, 3, end)


def _with_secrets(rows, at: int, field: Field) -> Iterator[tuple]:
    """Each row with its text, in column ``at``, and the secrets in it; many texts are tagged at once."""
    scores = WordScores(field)
    held, texts, size = [], [], 0
    for row in rows:
        held.append(row)
        texts.append((row[at] or b"").decode())
        size += len(texts[-1]) + 100
        if size >= BATCH_CHARS:
            yield from zip(held, texts, _find_all(texts, scores))
            held, texts, size = [], [], 0
    if held:
        yield from zip(held, texts, _find_all(texts, scores))


def _write(spans) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Secrets in every row of ``documents`` (doc_id, text); a missing text counts as empty.

    Returns the matches of each pattern as counts, and as spans
    ``kind:start:end`` in order of position, without and with learned ones.
    """
    field = train(documents)

    def run(rows):
        for (doc, _), _, spans in _with_secrets(rows, 1, field):
            kinds = [s.kind for s in spans]
            yield doc, *map(kinds.count, range(3)), _write(s for s in spans if s.kind < 3), _write(spans)

    return map_rows(documents.select("doc_id", "text"), run, FOUND)


def hide_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced, all rows and columns kept; ``n_chars`` follows the text."""
    field = train(documents)
    names = documents.columns
    at = names.index("text")

    def run(rows):
        for row, text, spans in _with_secrets(rows, at, field):
            row = [x.decode() if isinstance(x, bytes) and i in strings else x for i, x in enumerate(row)]
            parts, end = [], 0
            for span in spans:
                if span.start >= end:
                    parts += [text[end : span.start], REPLACEMENT]
                end = max(end, span.end)
            if parts:
                row[at] = "".join([*parts, text[end:]])
                if "n_chars" in names:
                    row[names.index("n_chars")] = len(row[at])
            yield tuple(row)

    strings = {i for i, f in enumerate(documents.schema) if f.dataType.simpleString() == "string"}
    return map_rows(documents, run, documents.schema)


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document, with a digest of those that the fixed patterns found."""
    found = scan_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans"
    )
