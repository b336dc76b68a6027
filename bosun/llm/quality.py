"""Quality rules on repetition: how much of a text lies inside duplicated n-grams and lines.

Boilerplate, spam and broken extraction repeat themselves.  For several
n-gram lengths the rule hashes every window of n words, finds the windows
that occur more than once in the text and measures the share of the text's
characters that their later copies cover; the same is done for whole lines.
A text is rejected when a share passes its limit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bosun.llm.batches import map_batches, map_rows
from bosun.llm.hashing import cover, hash_ngrams, hash_words

# Largest share of characters that may lie inside repeats of an earlier window of n words,
# and inside repeats of an earlier line: the limits published for the MassiveText corpus.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEATED_WORDS = 0.20

MEASURES = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ngram_shares array<double>, line_share double"
)

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def duplicated(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once, and which of those occurred earlier."""
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        none = np.zeros(len(hashes), dtype=bool)
        return none, none
    copies = np.isin(hashes, twice)
    later = copies.copy()
    later[np.unique(hashes, return_index=True)[1]] = False
    return copies, later


def duplicate_lines(text: bytes) -> tuple[int, int]:
    """Lines with a word that repeat an earlier one, and their characters other than white space."""
    lines: dict[bytes, int] = {}
    for line in text.split(b"\n"):
        lines[line] = lines.get(line, 0) + 1
    repeats = chars = 0
    for line, n in lines.items():
        if n > 1 and (words := line.split()):
            repeats += n - 1
            chars += (n - 1) * len(b"".join(words).decode())
    return repeats, chars


def measure(text: bytes | None) -> tuple:
    """All measures of one text and its verdict, in the order of MEASURES after doc_id."""
    text = text or b""
    words = hash_words(text)
    n, total = len(words.codes), int(words.chars.sum())
    symbols = int(_SYMBOL[np.frombuffer(text, dtype=np.uint8)].sum())
    dup_lines, line_chars = duplicate_lines(text)
    shares, repeat_words = [], 0
    for length in NGRAM_LIMITS:
        copies, later = duplicated(hash_ngrams(words.codes, length))
        if not later.any():  # then no longer window repeats either
            break
        if length == REPEAT_WINDOW:
            repeat_words = int(cover(copies, length, n).sum())
        shares.append(float(words.chars[cover(later, length, n)].sum() / total))
    shares += [0.0] * (len(NGRAM_LIMITS) - len(shares))
    line_share = line_chars / total if total else 0.0
    failed = n < MIN_WORDS or repeat_words > MAX_REPEATED_WORDS * n
    kept = not failed and line_share <= LINE_LIMIT and all(s <= m for s, m in zip(shares, NGRAM_LIMITS.values()))
    return n, total, symbols, dup_lines, repeat_words, failed, kept, shares, line_share


def repetition_measures(documents: DataFrame) -> DataFrame:
    """Measure every row of ``documents`` (doc_id, text) and judge it.

    A missing text counts as empty; an empty text has zero shares and fails
    for having fewer than MIN_WORDS words.  Rows that repeat are judged
    each; other columns are ignored.
    """
    return map_rows(
        documents.select("doc_id", "text"), lambda rows: ((doc, *measure(text)) for doc, text in rows), MEASURES
    )


def keep_good_texts(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose text passes, with all their columns.

    The verdict is taken batch by batch beside the rows, so nothing is shuffled.
    """
    at = documents.columns.index("text")

    def run(batches):
        for batch in batches:
            texts = batch.column(at)
            kept = [measure(t.as_buffer().to_pybytes() if t.is_valid else None)[6] for t in texts]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return map_batches(documents, run, documents.schema)


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return repetition_measures(spark.read.parquet(f"{tables_dir}/documents.parquet"))
