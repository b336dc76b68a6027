"""Near duplicates, fingerprints and repeated passages against plain comparisons of all texts."""

import random
import re

import pytest

from bosun.llm import fingerprints, links, near_duplicates, repeats
from bosun.operators.components import connected_components
from tests.llm.conftest import prose

WORD = re.compile("[^\x20\x09-\x0d]+")


def shingles(text):
    words = WORD.findall(text or "")
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def similar(a, b):
    one, other = shingles(a), shingles(b)
    return (a or "") == (b or "") or bool(one) and len(one & other) >= 0.8 * len(one | other)


@pytest.mark.parametrize("find", [near_duplicates.near_duplicates, fingerprints.near_copies])
@pytest.mark.parametrize("block", [200_000, 150])
def test_links_equal_all_pairs(documents, texts, nothing, find, block, monkeypatch):
    """Also when a group is cut into blocks."""
    monkeypatch.setattr(links, "BLOCK_SHINGLES", block)
    found = {r.doc_id: r for r in find(documents).collect()}
    assert find(nothing).count() == 0
    assert set(found) == set(texts)
    for doc, text in texts.items():
        assert found[doc].n_links == sum(similar(text, t) for d, t in texts.items() if d != doc), doc
    assert {found[d].class_id for d in (3, 4, 5, 6, 18)} == {3} and found[8].class_id == 8


@pytest.mark.parametrize("find", [near_duplicates.near_duplicates, fingerprints.near_copies])
def test_large_family_on_one_template(spark, find, monkeypatch):
    """Texts that share a template meet through each other, but only some are close enough."""
    monkeypatch.setattr(links, "BLOCK_SHINGLES", 2000)
    template, pick = prose(20, 100).split(" "), random.Random(4)
    family = {}
    for i in range(240):
        own = [*template, *prose(100 + i // 3, 14).split(" ")]  # three texts have each ending
        own[pick.randrange(100)] = f"own{i}"
        family[i] = " ".join(own)
    rows = spark.createDataFrame(list(family.items()), "doc_id long, text string")
    sets = {i: shingles(t) for i, t in family.items()}
    close = {i: {j for j in sets if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    assert 0 < sum(map(len, close.values())) < 240 * 239 / 2
    found = {r.doc_id: r.n_links for r in find(rows).collect()}
    assert sum(found.values()) >= 0.999 * sum(map(len, close.values()))
    assert all(found[i] <= len(close[i]) for i in close)


def test_prefix_follows_the_links_found():
    """Links that are easy to find leave whole labels in place, links near the threshold shorten them."""
    easy, hard = [0] * 19 + [100_000], [100_000] + [0] * 19
    assert near_duplicates.matched_prefix(easy) == near_duplicates.LABEL_LENGTH
    assert near_duplicates.matched_prefix(hard) == near_duplicates.matched_prefix([0] * 20) == 5
    assert near_duplicates.matched_prefix(hard, target=0.99999) < 5


def test_one_of_each_group_stays(documents, nothing):
    kept = near_duplicates.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {None, 3, 8, 9, 10, 12, 13, 14, 15, 16, 17, -7}
    assert near_duplicates.keep_one_of_each(nothing).count() == 0


def test_components(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(50, 50), (60, 59), (59, 60)]
    found = dict(connected_components(spark.createDataFrame(chain, "x long, y long")).collect())
    assert found == {**{i: 1 for i in range(1, 41)}, 50: 50, 59: 59, 60: 59}


def test_fingerprints_estimate_similarity(documents, texts):
    found = fingerprints.add_fingerprints(documents.select("doc_id", "text"), {"text": "print"}).collect()
    prints = {r.doc_id: r.print for r in found}
    assert prints[3] == prints[4] == prints[18] and prints[10] == prints[11] == prints[12]
    spark = documents.sparkSession
    pairs = spark.createDataFrame([(a, b, prints[a], prints[b]) for a in texts for b in texts], "a long, b long, x string, y string")
    for a, b, likeness in pairs.select("a", "b", fingerprints.likeness(pairs.x, pairs.y)).collect():
        one, other = shingles(texts[a]), shingles(texts[b])
        truth = len(one & other) / len(one | other) if one | other else 1.0
        assert abs(likeness - truth) < 0.2, (a, b)


@pytest.mark.parametrize("size", [1 << 19, 100])
def test_repeats_equal_all_windows(documents, texts, nothing, size, monkeypatch):
    """Also with small groups and batches."""
    monkeypatch.setattr(repeats, "GROUP_SUFFIXES", size)
    monkeypatch.setattr(repeats, "BATCH_WORDS", 4 * size)
    words = {d: WORD.findall(t or "") for d, t in texts.items()}
    first = {}
    for doc in sorted(words):
        for i in range(len(words[doc]) - 12):
            first.setdefault(tuple(words[doc][i : i + 13]), doc)
    found = {r.doc_id: r for r in repeats.remove_repeats(documents).collect()}
    for doc, own in words.items():
        gone = {i + k for i in range(len(own) - 12) for k in range(13) if first[tuple(own[i : i + 13])] < doc}
        left = " ".join(w for i, w in enumerate(own) if i not in gone)
        assert (found[doc].n_words, found[doc].n_removed, found[doc].text) == (len(own), len(gone), left), doc
    assert repeats.remove_repeats(nothing).count() == 0
