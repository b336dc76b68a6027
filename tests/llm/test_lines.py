"""Lines shared by many documents, against a plain count over all documents."""

import re
from collections import Counter

import pytest

from bosun.llm import lines
from tests.llm.conftest import SCHEMA, prose

ODD = [
    None,
    "",
    "\n",
    " \t\r\n\x0b\f",
    "Shared Line\n" * 3,
    "\x1cshared line\nshared  line\n shared line",
    "SHARED LINE\r\nonly here\n\tshared line \x0b\nÉcole\nécole",
    "tail\nshared line",
    "first\n" + " " * 5000 + "x\n" + "\n".join(f"row {i % 70}" for i in range(3000)),
]


def plain(texts, least):
    """Every text without common lines, its lines and the dropped ones, worked out in one pass."""

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))

    split = [(t or "").split("\n") for t in texts]
    held = Counter(k for own in split for k in {key(x) for x in own} if k)
    kept = [[x for x in own if held[key(x)] < least] for own in split]
    return [(len(own), len(own) - len(left), "\n".join(left)) for own, left in zip(split, kept)]


@pytest.fixture(scope="module")
def corpus():
    texts = [*ODD, *[f"{prose(i, 5)}\nShared line\n{prose(i % 4, 6)}\n\n{prose(i % 9, 3)} " for i in range(30)]]
    return [*enumerate(texts), (5, texts[5]), (5, "shared line\nother"), (None, "row 1\nshared line")]


@pytest.mark.parametrize("least, batches", [(3, 1), (10, 4)])
def test_common_lines_go(spark, corpus, least, batches):
    """Also when runs are merged on several levels, and with extra columns named like those of the operator."""
    rows = [(d, t, "en", "x", 1, "keep", 2) for d, t in corpus]
    found = lines.drop_common_lines(spark.createDataFrame(rows, SCHEMA), least, batches).collect()
    expected = zip([d for d, _ in corpus], plain([t for _, t in corpus], least))
    assert Counter(map(tuple, found)) == Counter((d, *x) for d, x in expected)


def test_nothing(nothing):
    assert lines.drop_common_lines(nothing).count() == 0


def test_runs_leave_out_what_is_known(spark):
    runs = lines.LineRuns(min_documents=2, buckets=4)
    for batch in ([[1, 2], [1, 1, None]], [[1, 3], [2]], [[4]], [[1, 4, 5]]):
        runs.add(spark.createDataFrame([(b,) for b in batch], "keys array<long>"))
    newest, merged = runs.levels
    assert [sorted(map(tuple, r.collect())) for r in newest] == [[(4, 1), (5, 1)]]
    assert [sorted(map(tuple, r.collect())) for r in merged] == [[(1, 2), (2, 2), (3, 1), (4, 1)]]
    assert sorted(r.line for r in runs.common().collect()) == [1, 2, 4]
