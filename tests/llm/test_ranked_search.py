"""Ranked search against scoring every document for every query."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from bosun.llm import ranked_search
from tests.llm.conftest import prose


def terms(text):
    found = re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def score_all(documents, items, top):
    """The best documents of each item, by the formula and without an index."""
    counted = [(d, Counter(terms(t))) for d, t in documents]
    n = sum(bool(c) for _, c in counted)
    total = sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    ranked = set()
    for item, text in items:
        scores = []
        for doc, own in counted:
            norm = 75 + 25 * own.total() * n // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * norm))
                for t in terms(text)
            )
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        ranked |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)}
    return ranked


@pytest.mark.parametrize("block, passes", [(1 << 21, 1 << 17), (400, 30)])
def test_ranks_equal_scoring_everything(spark, documents, texts, block, passes, monkeypatch):
    """Also over many small blocks and with the queries in several passes."""
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block)
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", passes)
    monkeypatch.setattr(ranked_search, "RANGES", 3)
    more = [(100 + i, f"{prose(i % 40, 30)} École-{i % 7}_x") for i in range(90)]
    rows = [*texts.items(), (None, prose(9, 20)), *more]
    corpus = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    items = [(1, prose(1, 20)), (2, "école x x"), (3, "école, nothing else"), (4, None), (5, "?!"), (6, "ONE two"), (7, prose(3, 15)), (7, prose(3, 15))]
    found = ranked_search.rank_documents(corpus, spark.createDataFrame(items, "item_id long, text string"), top=6)
    rows_found = [tuple(r) for r in found.collect()]
    assert len(rows_found) == len(set(rows_found)) and set(rows_found) == score_all(rows, items[:7], 6)


def test_no_documents(spark, nothing):
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert ranked_search.rank_documents(nothing, items).count() == 0
    assert ranked_search.rank_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0


def test_paths_lead_to_every_cell():
    pick = np.random.default_rng(5)
    cells = np.unique(pick.integers(0, 40 * 13, 90))
    rows, columns, impacts = cells // 13, cells % 13, pick.integers(1, 100, len(cells))
    treap = ranked_search.Treap(rows, columns, impacts, 13)
    for row in range(45):
        for column in range(16):
            node = treap.root(np.array([row]))
            for level in reversed(range(treap.height)):
                node = treap.child(node, np.array([(row >> level & 1) * 2 + (column >> level & 1)]))
            assert treap.maxima[node][0] == impacts[(rows == row) & (columns == column)].sum()
