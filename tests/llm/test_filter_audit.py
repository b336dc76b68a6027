"""The filter audit against running the filters one after another."""

import re
from itertools import permutations

from bosun.llm import filter_audit
from tests.llm.conftest import SCHEMA, prose


def fails(doc, text, rows):
    """The filters a text fails, straight from their definitions."""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": any(t == text and d < doc for d, t, _ in rows),
    }


def test_audit_equals_running_the_filters(spark):
    varied = " ".join(f"word{i}" for i in range(250))
    texts = [None, "", " \t", varied, varied, varied + " #", varied.upper(), "É" * 40 + "A", prose(1, 300), prose(1, 300), "A|B", varied]
    rows = [(i * 3 % 37, t, [None, "", "en", "de"][i % 4]) for i, t in enumerate([*texts, *texts[3:9], prose(2, 250) + " É" * 300])]
    labels = {d: (i % 2, i % 3 // 2) for i, (d, *_) in enumerate(rows) if i % 5}
    documents = spark.createDataFrame([(d, t, g, "x", 1, "keep", 2) for d, t, g in rows], SCHEMA).repartition(3)
    marks = spark.createDataFrame([(d, *x) for d, x in labels.items()] + [(999, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_orders(filter_audit.count_failures(documents, marks)).collect()

    rows = [(d, t or "", g or "") for d, t, g in rows]
    failed = {d: fails(d, t, rows) for d, t, _ in rows}
    expected, removals = {}, {}
    for part in {g for *_, g in rows}:
        own = [d for d, _, g in rows if g == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d in left if failed[d][name]]
                left = [d for d in left if d not in gone]
                total = sum(failed[d][name] for d in own)
                unique = sum(failed[d][name] and sum(failed[d].values()) == 1 for d in own)
                good, toxic = (sum(labels.get(d, (0, 0))[k] for d in gone) for k in (0, 1))
                expected[part, order, step] = (len(left), len(gone), total - len(gone), unique, good, toxic)
                removals[part, name] = removals.get((part, name), 0) + len(gone)
    assert len(found) == len(expected) == 3 * 600
    for part, order, step, *counts, shapley in found:
        assert tuple(counts) == expected[part, order, step], (part, order, step)
        assert shapley == removals[part, order[step - 1]]


def test_repeated_and_missing_ids(spark, nothing):
    """Of equal texts exactly one is no copy, also when ids repeat or are missing."""
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (2, "b"), (None, "c"), (None, "c")]
    documents = spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, lang string")
    marks = spark.createDataFrame([(1, 1, None), (1, None, 1)], "doc_id long, quality int, toxic int")
    counts = {r.failed: tuple(r[2:]) for r in filter_audit.count_failures(documents, marks).collect()}
    assert counts == {0b10001: (4, 1, 1), 0b00001: (3, 1, 1)}
    assert filter_audit.audit_orders(filter_audit.count_failures(nothing, marks)).count() == 0
