"""Byte-pair encoding and decoding as streaming transducers.

A merge list decides how a word splits into tokens, and a merge can depend on
letters far to its right.  How far is a property of the merge list: the
*lookahead*, computed once from it.  A word is read through a window; a token
that ends more than the lookahead before the window's end can no longer change
and is emitted, and reading goes on behind it.  So even a word of any length
takes a window of memory.  Decoding turns token ids into bytes and bytes into
text with a decoder that keeps only an unfinished character between tokens.

The merge list and vocabulary come from a ``tokenizer.json`` file; nothing is
trained here.  What counts as a letter follows the Unicode version of the
``regex`` package.
"""

from __future__ import annotations

import codecs
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bosun.llm.batches import map_rows

TOKENIZER_FILE = "word_bpe_49k.json"
REMEMBERED_WORDS = 1 << 17
CHUNK = 256
SHIFT = 24  # bits of a token id
MASK, NEVER = (1 << SHIFT) - 1, 1 << 62
# How byte-level tokenizers split a text when their file names no pattern.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a vocabulary: itself where printable, else the next from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def sufficient_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """How many letters behind a token can at most decide whether it stands.

    ``formed[t]`` bounds the letters after ``t`` that decide whether ``t``
    forms, ``taken[t]`` those that decide whether ``t``, once formed, is
    merged with what follows.  A merge only competes with earlier ones, so one
    pass in order of rank fills both.
    """
    formed: dict[str, int] = {}
    taken: dict[str, int] = {}
    for left, right in merges:
        behind = max(formed.get(right, 0), taken.get(right, 0))
        formed[left + right] = max(behind, formed.get(left, 0), taken.get(left, 0), formed.get(left + right, 0))
        taken[left] = max(taken.get(left, 0), len(right) + behind)
    return max(taken.values(), default=0)


class Encoder(dict):
    """Texts to token ids; as a dictionary, it remembers the ids of recent words between blanks."""

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        model = spec["model"]
        vocab = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        suffix = model.get("end_of_word_suffix") or ""
        self.lookahead = sufficient_lookahead((a.removesuffix(suffix), b.removesuffix(suffix)) for a, b in merges)
        # a pair of ids gives its rank and the merged id as one number, so that the least is the next to apply
        self.merges = {vocab[a] << SHIFT | vocab[b]: rank << SHIFT | vocab[a + b] for rank, (a, b) in enumerate(merges)}
        self.letters = [vocab[letter] for letter in byte_letters()]
        self.last_letters = [vocab[letter + suffix] for letter in byte_letters()]
        self.lengths = {i: len(token.removesuffix(suffix)) for token, i in vocab.items()}
        self.packed = {i: i.to_bytes(4, "little") for i in vocab.values()}
        self.words: dict[str, bytes] = {}
        steps = [spec.get("normalizer") or {}, spec.get("pre_tokenizer") or {}]
        steps = [x for s in steps for x in s.get("normalizers", s.get("pretokenizers", [s]))]
        self.lower = any(s.get("type") == "Lowercase" for s in steps)
        self.compose = any(s.get("type") == "NFC" for s in steps)
        split = next((s["pattern"]["Regex"] for s in steps if s.get("type") == "Split"), None)
        self.pattern = regex.compile(split or BYTE_LEVEL_PATTERN)
        self.drops_spaces = split is not None
        self.special = {t["content"]: t["id"].to_bytes(4, "little") for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or "(?!)")

    def __missing__(self, part: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
            self.words.clear()
        found = []
        for word in self.pattern.findall(part):
            ids = self.words.get(word)
            if ids is None:
                ids = self.words[word] = b"".join([self.packed[i] for i in self.split(word)])
            found.append(ids)
        self[part] = ids = b"".join(found)
        return ids

    def split(self, word: str, chunk: int = CHUNK) -> Iterator[int]:
        """The token ids of one word, each emitted as soon as it is stable."""
        letters, at = word.encode(), 0
        while len(letters) - at > self.lookahead + chunk:
            stable = at + chunk
            for token in self.merge([self.letters[b] for b in letters[at : stable + self.lookahead]]):
                if at + self.lengths[token] > stable:
                    break
                yield token
                at += self.lengths[token]
        yield from self.merge([*[self.letters[b] for b in letters[at:-1]], self.last_letters[letters[-1]]])

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the merge of lowest rank, leftmost first, until none applies."""
        look = self.merges.get
        pairs = [look(a << SHIFT | b, NEVER) for a, b in zip(ids, ids[1:])]
        while pairs and (least := min(pairs)) != NEVER:
            i = pairs.index(least)
            merged = least & MASK
            ids[i : i + 2] = (merged,)
            del pairs[i]
            if i:
                pairs[i - 1] = look(ids[i - 1] << SHIFT | merged, NEVER)
            if i < len(pairs):
                pairs[i] = look(merged << SHIFT | ids[i + 1], NEVER)
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers; special tokens in the text keep their ids."""
        at, parts = 0, []
        for found in self.special_pattern.finditer(text):
            parts += [self.encode_plain(text[at : found.start()]), self.special[found[0]]]
            at = found.end()
        return b"".join([*parts, self.encode_plain(text[at:] if at else text)])

    def encode_plain(self, text: str) -> bytes:
        if self.compose:
            text = unicodedata.normalize("NFC", text)
        if self.lower:
            # one letter at a time: lower() alone writes a sigma that ends a word differently
            text = text.replace("Σ", "σ").lower()
        # words never reach over a blank that the pattern drops, so what stands between blanks can be remembered
        parts = text.replace("\n", " ").split(" ") if self.drops_spaces else self.pattern.findall(text)
        return b"".join(map(self.__getitem__, parts))


class Decoder:
    """Token ids to text, fed in pieces of any size."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        tokens = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        if (spec.get("decoder") or {}).get("type") == "ByteLevel":
            codes = {letter: byte for byte, letter in enumerate(byte_letters())}
            self.pieces = {i: bytes(codes[c] for c in t) for i, t in tokens.items()}
            self.gap = 0
        else:  # without a decoder, the tokens themselves are the text, separated by spaces
            self.pieces = {i: b" " + t.encode() for i, t in tokens.items()}
            self.gap = 1
        self.start()

    def start(self) -> None:
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")
        self.skip = self.gap

    def feed(self, ids: list[int], final: bool = False) -> str:
        """The text that is certain after these further ids."""
        data = b"".join(map(self.pieces.__getitem__, ids))
        if data and self.skip:
            data, self.skip = data[1:], 0
        return self.characters.decode(data, final)

    def decode(self, ids: bytes, piece: int = 1 << 16) -> str:
        self.start()
        numbers = np.frombuffer(ids, dtype="<u4")
        return "".join(
            [self.feed(numbers[i : i + piece].tolist()) for i in range(0, len(numbers), piece)] + [self.feed([], True)]
        )


def encode_documents(documents: DataFrame, definition: str) -> DataFrame:
    """(doc_id, ids) for every row of ``documents`` (doc_id, text); a missing text counts as empty.

    ``definition`` is the content of a tokenizer.json file, ``ids`` the token
    ids as little-endian unsigned 32-bit integers.
    """

    def run(rows):
        encoder = Encoder(definition)
        return ((doc, encoder.encode((text or b"").decode())) for doc, text in rows)

    return map_rows(documents.select("doc_id", "text"), run, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the decoded ``text`` beside the ids."""

    def run(rows):
        decoder = Decoder(definition)
        return ((doc, ids, decoder.decode(ids)) for doc, ids in rows)

    return map_rows(encoded.select("doc_id", "ids"), run, "doc_id long, ids binary, text string")


def read_definition(path: str | None = None) -> str:
    """The content of a tokenizer.json file, by default TOKENIZER_FILE in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def round_trip_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as a token count and digests of both results."""
    definition = read_definition()
    encoded = encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), definition)
    return decode_documents(encoded, definition).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
