"""Class-based n-gram language model: Brown classes by exchange, and the probability of every text.

A word's probability is that of its class after the class before it, times
that of the word within its class.  Classes come from exchange clustering on
the bigrams of the whole training part: symbols move to the class that raises
the likelihood most until none moves.

The vocabulary grows with the corpus and is never held in one place.  Texts
are read once, in chunks; a chunk sends out its distinct words, and gets their
counts over all chunks back.  Words with a frequency of at least MIN_SHARE, of
which there can be no more than 1 / MIN_SHARE, are exchanged one by one, with
rarer words standing beside them by the size of their count.  Then every rarer
word gets its own class, the most likely one given the classes before and
after it wherever it occurs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bosun.llm.batches import arrow_schema, map_rows, rows_of
from bosun.llm.hashing import hash_words
from bosun.sources.tables import cut_lineage, store_sorted

MIN_SHARE = 1 / 4000
CLASSES = 48
EXCHANGE_ROUNDS = 8
SMOOTHING = 5.0
CHUNK_WORDS = 1 << 22
END = 1  # code of the end of a text
BANDS = 64  # symbols of rarer words, by the size of their count
UNSEEN = CLASSES  # class of words without a training count

READ = "kind string, chunk long, doc_id long, held_out boolean, places binary, place long, code long, n long"
PAIRS = "pair long, n long"
CONTEXTS = "code long, contexts array<long>"
ASSIGNED = "code long, class int"
NAMED = "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, base_sum double, classes binary"
SCORES = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


def is_held_out(doc_id: int | None) -> bool:
    """Whether a document is kept out of training: every tenth, by the checksum of its id."""
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % 10 == 0


def _read_chunks(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Cut texts into chunks: one row for each text with its words as places in the chunk's word list, and the list.

    The list begins with the words that training texts use most, so most places are small and take little room.
    """
    chunk = TaskContext.get().partitionId() << 32
    held, words = [], 0
    for doc, text in rows:
        codes = np.append(hash_words((text or b"").lower()).codes, np.uint64(END))
        held.append((doc, is_held_out(doc), codes))
        words += len(codes)
        if words >= CHUNK_WORDS:
            yield from _chunk(held, chunk, schema)
            held, words, chunk = [], 0, chunk + 1
    if held:
        yield from _chunk(held, chunk, schema)


def _chunk(held, chunk, schema):
    codes, places = np.unique(np.concatenate([c for *_, c in held]), return_inverse=True)
    lengths = [len(c) for *_, c in held]
    trains = np.repeat([not out for _, out, _ in held], lengths)
    counts = np.bincount(places[trains], minlength=len(codes))
    order = np.argsort(-counts, kind="stable")
    codes, counts, places = codes[order], counts[order], np.argsort(order)[places]
    ends = np.cumsum(lengths)
    streams = [_pack(places[e - n : e]) for e, n in zip(ends, lengths)]
    for start in range(0, len(held), 1000):
        part = held[start : start + 1000]
        yield _batch(schema, len(part), "text", chunk, [d for d, *_ in part], [o for _, o, _ in part], streams[start : start + 1000])
    for start in range(0, len(codes), 100_000):
        part = slice(start, start + 100_000)
        place = np.arange(start, start + len(codes[part]))
        yield _batch(schema, len(place), "word", chunk, place=place, code=codes[part].view(np.int64), n=counts[part])


def _batch(schema, rows, kind, chunk, doc_id=None, held_out=None, places=None, place=None, code=None, n=None) -> pa.RecordBatch:
    columns = [[kind] * rows, np.full(rows, chunk), doc_id, held_out, places, place, code, n]
    arrays = [pa.nulls(rows, f.type) if c is None else pa.array(c, f.type) for c, f in zip(columns, schema)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def exchange_classes(bigrams: np.ndarray, classes: int = CLASSES, rounds: int = EXCHANGE_ROUNDS) -> np.ndarray:
    """The class of each symbol, given how often symbol i is followed by symbol j.

    Starts with classes of similar total frequency and moves one symbol at a
    time to the class that gives the bigrams the highest likelihood.
    """
    size = len(bigrams)
    weight = bigrams.sum(axis=0) + bigrams.sum(axis=1)
    label = np.empty(size, dtype=np.int64)
    label[np.argsort(-weight, kind="stable")] = np.arange(size) % classes
    one_hot = np.eye(classes)[label]
    after, before = bigrams @ one_hot, bigrams.T @ one_hot  # by symbol: classes that follow and precede it
    between = one_hot.T @ after

    def entropy(x):
        return x * np.log(np.maximum(x, 1e-300))

    for _ in range(rounds):
        moved = 0
        for i in np.argsort(-weight, kind="stable"):
            old, own = label[i], bigrams[i, i]
            follows, precedes = after[i].copy(), before[i].copy()
            follows[old] -= own
            precedes[old] -= own
            between[old] -= follows
            between[:, old] -= precedes
            between[old, old] -= own
            rows, columns, same = between.sum(axis=1), between.sum(axis=0), between.diagonal()
            gain = (entropy(between + follows) - entropy(between)).sum(axis=1)
            gain += (entropy(between + precedes[:, None]) - entropy(between)).sum(axis=0)
            gain += entropy(same + follows + precedes + own) + entropy(same)
            gain -= entropy(same + follows) + entropy(same + precedes)
            gain -= entropy(rows + follows.sum() + own) - entropy(rows)
            gain -= entropy(columns + precedes.sum() + own) - entropy(columns)
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-6 else old
            between[new] += follows
            between[:, new] += precedes
            between[new, new] += own
            if new != old:
                label[i], moved = new, moved + 1
                after[:, old] -= bigrams[:, i]
                after[:, new] += bigrams[:, i]
                before[:, old] -= bigrams[i]
                before[:, new] += bigrams[i]
        if not moved:
            break
    return label


def score_texts(documents: DataFrame) -> DataFrame:
    """Learn from the training part of ``documents`` (doc_id, text) and score every row.

    Lower-cased words (A to Z) and one end are the tokens of a text; a missing
    text has only the end.  ``score`` is the model's log10 probability of the
    text, ``base_score`` that of single words with counts raised by 0.1;
    all words without a training count are one event in both.  Rows that
    repeat count as often as they occur.
    """
    schema = arrow_schema(READ)
    documents = documents.select("doc_id", "text")
    read = documents.mapInArrow(lambda batches: _read_chunks(rows_of(batches), schema), READ)
    # stored by chunk, so that the texts stay where they are whenever a chunk meets its words
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    read = store_sorted(read, "chunk", buckets, "chunks")
    words = read.filter("kind = 'word'").select("chunk", "place", "code", "n")
    once = cut_lineage(words.groupBy("code").agg(F.sum("n").alias("count")).filter("count > 0"), "totals")
    tokens, distinct, single = once.agg(F.sum("count"), F.count("code"), F.count_if(F.col("count") == 1)).first()
    tokens = tokens or 0
    least = max(1, tokens * MIN_SHARE)
    common = once.filter(F.col("count") >= least).select("code").collect()
    common = np.sort(np.array([r.code for r in common], dtype=np.int64))

    texts = read.filter("kind = 'text'").select("chunk", "doc_id", "held_out", "places")
    counted = words.join(once, "code", "left").select("chunk", "place", "code", F.coalesce("count", F.lit(0)).alias("count"))
    counted = cut_lineage(counted, "counts")
    named_code = F.when(F.col("count") >= least, F.col("code")).otherwise(0).alias("code")  # only common words are told apart
    size = len(common) + BANDS
    pair_schema, context_schema, assigned_schema, named_schema = map(arrow_schema, (PAIRS, CONTEXTS, ASSIGNED, NAMED))

    def count_symbols(texts: pa.Table, words: pa.Table) -> pa.Table:
        codes, counts = _word_list(words, "code", "count")
        return _count_pairs(_symbols(codes, counts, common)[_training_places(texts)], size, pair_schema)

    listed = counted.select("chunk", "place", "count", named_code)
    bigrams = _add_up(texts.groupBy("chunk").cogroup(listed.groupBy("chunk")).applyInArrow(count_symbols, PAIRS), size)
    label = exchange_classes(bigrams)
    one_hot = np.eye(CLASSES + 1)[label]
    steps = ClassModel(one_hot.T @ bigrams @ one_hot, tokens, single).step[:CLASSES, :CLASSES]

    def count_contexts(texts: pa.Table, words: pa.Table) -> pa.Table:
        codes, counts = _word_list(words, "code", "count")
        symbols = _symbols(codes, counts, common)
        return _count_contexts(_training_places(texts), codes, label[symbols], symbols >= len(common), context_schema)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _assign_classes(batches, np.vstack([steps, steps.T]), assigned_schema)

    contexts = texts.groupBy("chunk").cogroup(counted.groupBy("chunk")).applyInArrow(count_contexts, CONTEXTS)
    rare = contexts.repartition("code").sortWithinPartitions("code").mapInArrow(assign, ASSIGNED)

    def name_words(texts: pa.Table, words: pa.Table) -> pa.Table:
        codes, counts, own = _word_list(words, "code", "count", "class")
        classes = np.where(own < 0, label[_symbols(codes, counts, common)], own)
        return _name_words(texts, counts, np.where(counts > 0, classes, UNSEEN), named_schema)

    classed = counted.join(rare, "code", "left").select("chunk", "place", "count", named_code, F.coalesce("class", F.lit(-1)).alias("class"))
    named = cut_lineage(texts.groupBy("chunk").cogroup(classed.groupBy("chunk")).applyInArrow(name_words, NAMED), "classes")
    pairs = map_rows(named.filter("not held_out").select("classes"), _count_moves, PAIRS)
    model = ClassModel(_add_up(pairs, CLASSES + 1), tokens, single)
    offset = np.log10(tokens + 0.1 * (distinct + 1))

    def score(rows):
        for doc, held_out, n, known, log_counts, base_sum, classes in rows:
            found = model.score(np.frombuffer(classes, dtype=np.uint8), known, log_counts)
            yield doc, held_out, n, known, tokens, base_sum - n * offset, found

    return map_rows(named, score, SCORES)


def _word_list(words: pa.Table, *columns: str) -> list[np.ndarray]:
    """Columns of a chunk's words in the order that places refer to."""
    order = np.argsort(words["place"].to_numpy())
    return [words[c].to_numpy()[order] for c in columns]


def _pack(places: np.ndarray) -> bytes:
    """Places as planes of equal bytes, of which the higher ones are nearly empty, compressed for the shuffles ahead."""
    return zlib.compress(places.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _places(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _training_places(texts: pa.Table) -> np.ndarray:
    """The training texts of a chunk, one after the other; as each closes with an end, each also begins after one."""
    kept = texts.filter(pc.invert(texts["held_out"]))["places"].to_pylist()
    return np.concatenate([np.empty(0, dtype="<u4"), *map(_places, kept)])


def _symbols(codes: np.ndarray, counts: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The symbols of words in the exchange: common words one by one, others by the size of their count."""
    band = len(common) + np.log2(np.maximum(counts, 1)).astype(np.int64)
    if not len(common):
        return band
    place = np.minimum(np.searchsorted(common, codes), len(common) - 1)
    return np.where(common[place] == codes, place, band)


def _count_pairs(ids: np.ndarray, size: int, schema: pa.Schema) -> pa.Table:
    """How often each symbol follows another, as ``first * size + second``; the first follows the last."""
    counts = np.bincount(np.roll(ids, 1).astype(np.int64) * size + ids, minlength=1)
    pairs = np.flatnonzero(counts)
    return pa.Table.from_arrays([pa.array(pairs), pa.array(counts[pairs])], schema=schema)


def _add_up(pairs: DataFrame, size: int) -> np.ndarray:
    found = pairs.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros((size, size))
    total.ravel()[found["pair"].to_numpy()] = found["n"].to_numpy()
    return total


def _count_moves(rows) -> Iterator[tuple]:
    """How often each class follows another in the texts of a partition."""
    size = CLASSES + 1
    total = np.zeros(size * size, dtype=np.int64)
    for (classes,) in rows:
        ids = np.frombuffer(classes, dtype=np.uint8).astype(np.int64)
        total += np.bincount(np.roll(ids, 1) * size + ids, minlength=size * size)
    found = np.flatnonzero(total)
    yield from zip(found.tolist(), total[found].tolist())


def _count_contexts(
    at: np.ndarray, codes: np.ndarray, classes: np.ndarray, is_rare: np.ndarray, schema: pa.Schema
) -> pa.Table:
    """For each rare word of a chunk, how often each class stands before it and after it.

    A context is the class before, or CLASSES plus the class after; it is
    packed with its count as ``count * 2 * CLASSES + context``.
    """
    own, rare = classes[at], is_rare[at]
    start = at[rare].astype(np.int64) * 2 * CLASSES
    keys = np.concatenate([start + np.roll(own, 1)[rare], start + CLASSES + np.roll(own, -1)[rare]])
    keys, n = np.unique(keys, return_counts=True)
    words, first = np.unique(keys // (2 * CLASSES), return_index=True)
    packed = pa.array(n * 2 * CLASSES + keys % (2 * CLASSES), pa.int64())
    lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(keys)), pa.int32()), packed)
    return pa.Table.from_arrays([pa.array(codes[words], pa.int64()), lists.cast(schema.field("contexts").type)], schema=schema)


def _assign_classes(batches: Iterator[pa.RecordBatch], gain: np.ndarray, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The most likely class of each word, whose rows of contexts follow each other.

    ``gain`` has the log probability that one context adds to each class.
    """
    width = len(gain)

    def choose(codes, counts):
        return pa.RecordBatch.from_arrays([pa.array(codes), pa.array((counts @ gain).argmax(axis=1), pa.int32())], schema=schema)

    last, held = np.empty(0, dtype=np.int64), np.empty((0, width))  # the last word may go on in the next batch
    for batch in batches:
        if not batch.num_rows:
            continue
        lists = batch.column("contexts")
        codes, word = np.unique(np.append(last, batch.column("code").to_numpy()), return_inverse=True)
        packed = lists.flatten().to_numpy()
        owner = np.repeat(word[len(last) :], pc.list_value_length(lists).to_numpy())
        counts = np.bincount(owner * width + packed % width, packed // width, len(codes) * width).reshape(-1, width)
        counts[: len(last)] += held
        yield choose(codes[:-1], counts[:-1])
        last, held = codes[-1:], counts[-1:]
    if len(last):
        yield choose(last, held)


def _name_words(texts: pa.Table, counts: np.ndarray, classes: np.ndarray, schema: pa.Schema) -> pa.Table:
    """Replace the words of a chunk's texts by their classes, and add up what depends on their counts."""
    classes = classes.astype(np.uint8)
    log_count, log_base = np.log10(np.maximum(counts, 1)), np.log10(counts + 0.1)
    rows = []
    for doc, held_out, places in zip(*[texts[c].to_pylist() for c in ("doc_id", "held_out", "places")]):
        at = _places(places)
        known = int((counts[at] > 0).sum())
        rows.append((doc, held_out, len(at), known, log_count[at].sum(), log_base[at].sum(), classes[at].tobytes()))
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


class ClassModel:
    """Class transitions and word emissions as log10 probabilities."""

    def __init__(self, moves: np.ndarray, tokens: int, single: int):
        """Learn from how often each class follows another; the last class is that of unseen words."""
        sizes = moves.sum(axis=0)
        share = (sizes + 1e-9) / (sizes.sum() + 1e-9 * len(moves))
        self.step = np.log10((moves + SMOOTHING * share) / (moves.sum(axis=1, keepdims=True) + SMOOTHING))
        self.step -= np.log10(np.maximum(sizes, 1))
        # new words are as likely as words met once were, each time one was met (Good and Turing)
        new = min(0.5, max(single, 0.1) / tokens) if tokens else 1.0
        self.log_new, self.log_old = np.log10(new), np.log10(max(1 - new, 1e-9))

    def score(self, classes: np.ndarray, known: int, log_counts: float) -> float:
        """Log10 probability of a text, whose known words have counts with logarithms adding up to ``log_counts``."""
        steps = self.step[np.roll(classes, 1), classes][classes != UNSEEN]
        return float(steps.sum() + log_counts + known * self.log_old + (len(classes) - known) * self.log_new)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of every document under the class model and under single words."""
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
