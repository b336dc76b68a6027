"""Operators that look at the corpus as a whole: language model, mixing and sharding."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bosun.llm import language_model, mixing, sharding
from tests.llm.conftest import prose


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall("[^\x20\x09-\x0d]+", lower), None]


@pytest.mark.parametrize("chunk", [1 << 21, 50])
def test_single_word_score(documents, texts, chunk, monkeypatch, nothing):
    monkeypatch.setattr(language_model, "CHUNK_WORDS", chunk)
    known = documents.filter("doc_id IS NOT NULL")
    found = {r.doc_id: r for r in language_model.score_texts(known).collect()}
    held_out = {d for d in texts if zlib.crc32(str(d).encode()) % 10 == 0}
    counts = Counter(w for d, t in texts.items() if d not in held_out for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    for doc, text in texts.items():
        own, row = tokens(text), found[doc]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own)
        assert (row.held_out, row.n_tokens, row.n_known) == (doc in held_out, len(own), sum(counts[w] > 0 for w in own))
        assert row.train_tokens == total and row.base_score == pytest.approx(base) and row.score < 0
    assert language_model.score_texts(nothing).count() == 0


def test_classes_beat_single_words_on_held_out_texts(spark):
    """In these texts a word of one kind always follows one of the other kind."""
    pick = np.random.default_rng(1)
    rows = [(i, " ".join(f"{k}{pick.integers(30)}" for _ in range(60) for k in ("n", "v"))) for i in range(300)]
    scores = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).filter("held_out")
    ours, words = scores.agg(F.sum("score"), F.sum("base_score")).first()
    assert ours > 0.9 * words


def test_rare_words_get_classes_from_their_neighbours(spark, monkeypatch):
    """Rare words of two kinds, equally frequent, stand between other frequent words."""
    monkeypatch.setattr(language_model, "MIN_SHARE", 1 / 50)
    pick = np.random.default_rng(3)
    around = {"n": "the {} of", "v": "to {} up"}
    rows = []
    for i in range(400):
        kinds = pick.choice(["n", "v"], 40)
        rows.append((i, " ".join(around[k].format(f"{k}{pick.integers(200)}") for k in kinds)))
    scores = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).filter("held_out")
    ours, phrases = scores.agg(F.sum("score"), F.sum((F.col("n_tokens") - 1) / 3)).first()
    # a phrase takes one choice of two kinds and one of 200 words; a class that mixes the kinds costs two choices more
    assert ours / phrases > -math.log10(2 * 200) - 0.15


def test_exchange_separates_the_kinds():
    bigrams = np.zeros((20, 20))
    bigrams[:10, 10:] = bigrams[10:, :10] = 5 + np.random.default_rng(2).integers(3, size=(10, 10))
    label = language_model.exchange_classes(bigrams, classes=2)
    assert len(set(label[:10])) == len(set(label[10:])) == 1 and label[0] != label[10]


def test_mix(spark, documents, nothing):
    rows = [(i, prose(i, 50), "large" if i < 80 else "small" if i < 90 else None) for i in range(100)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, source string")
    shown = mixing.mix_sources(corpus, max_passes=3.0).collect()
    times = Counter(r.doc_id for r in shown)
    assert all(times[i] == 1 for i in range(80)) and all(2 <= times[i] <= 3 for i in range(80, 100))
    assert len({r.place for r in shown}) == len(shown)
    totals = corpus.groupBy("source").agg((F.count("*") * 50).alias("tokens"))
    assert mixing.choose_exponent(totals, max_passes=1.0) == pytest.approx(1, abs=1e-4)
    assert mixing.choose_exponent(totals, entropy=math.log(3) - 1e-3) < 0.1
    repeated = mixing.repeat_documents(documents)
    assert repeated.columns == documents.columns and repeated.select("doc_id").distinct().count() == documents.count()
    assert mixing.mix_sources(nothing).count() == 0


def test_repeating_does_not_exchange_texts(spark):
    """Documents are repeated as often as the mix shows them, without a join that sorts whole texts."""
    rows = [(i, prose(i, 10), "ab"[i % 5 == 0] if i % 7 else None) for i in range(3000)]
    rows += [(7, "in two sources", "b"), (None, "no id", "a")]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, source string")
    shown = mixing.mix_sources(corpus).groupBy("doc_id").agg(F.max("pass") + 1).collect()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    try:
        repeated = mixing.repeat_documents(corpus)
        found = Counter(r.doc_id for r in repeated.collect())
        plan = repeated._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    times = {doc: n for doc, n in shown if doc is not None}
    assert found == {**times, 7: 2 * times[7], None: 1} and len(set(times.values())) > 1
    assert "SortMergeJoin" not in plan


def test_blocks_hold_every_source_by_its_weight(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_TOKENS", 1000)
    rows = [(i, prose(i, 10), "a" if i % 4 else "b") for i in range(1200)]
    shown = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_passes=1.0)
    blocks = Counter((r.block, r.source) for r in shown.collect())
    assert all(abs(blocks[b, "a"] - 75) <= 1 and abs(blocks[b, "b"] - 25) <= 1 for b in range(11))


def test_curve_visits_neighbours(spark):
    points = [(a, b, c, a, b, c) for a in range(4) for b in range(4) for c in range(4)]
    frame = spark.createDataFrame(points, "a long, b long, c long, x long, y long, z long")
    path = sorted(sharding.hilbert_index(frame, ["x", "y", "z"], 2, "at").collect(), key=lambda r: r["at"])
    assert [r["at"] for r in path] == list(range(64))
    assert all(sum(abs(p[i] - q[i]) for i in range(3)) == 1 for p, q in zip(path, path[1:]))


def test_shards(documents, nothing):
    rows = sharding.assign_shards(documents, ["lang", "source", "n_chars"], ["doc_id"], shards=4).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == documents.count() and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))
    assert sharding.assign_shards(nothing, ["lang", "n_chars"], ["doc_id"]).count() == 0
