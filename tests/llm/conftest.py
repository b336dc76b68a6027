"""Small corpora, made up for the tests."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, count long"
WORDS = [a + b for a in ("ba", "ne", "ri", "so", "tu", "ki", "lo") for b in ("n", "mo", "da", "pe", "ra", "té")]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(words))


def edited(text: str, at: int) -> str:
    words = text.split(" ")
    words[at] = "changed"
    return " ".join(words)


@pytest.fixture(scope="session")
def texts() -> dict:
    """Documents by id: copies, near copies, shared passages, and texts that are odd in some way."""
    base, shared = prose(1, 120), prose(2, 40)
    return {
        3: base,
        4: base,
        5: edited(base, 60),
        6: edited(edited(base, 60), 100),
        8: prose(3, 30) + " " + shared + "\n" + prose(4, 30),
        9: prose(5, 25) + "\n" + shared + " " + prose(6, 35),
        10: None,
        11: "",
        12: " \t\n ",
        13: "one",
        14: "one two three \x1c four",
        15: ("again and again the same line\n" * 30).strip(),
        16: prose(7, 3000),
        17: "x" * 3000 + " ### $$$ " + "é" * 50,
        18: "  " + base.replace(" ", "  "),
        -7: prose(8, 60),
    }


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts as a table with columns that operators might use themselves, a row without id and a missing source."""
    rows = [(d, t, "en", "big" if d < 12 else f"s{d % 3}", len(t or ""), "x", 1) for d, t in texts.items()]
    return spark.createDataFrame([*rows, (None, prose(9, 20), None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
