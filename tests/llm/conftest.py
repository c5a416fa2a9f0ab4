"""Small document tables made up for the tests, odd rows included."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, component string, label string"


def prose(seed: int, n: int) -> str:
    """n made-up words."""
    random_ = random.Random(seed)
    return " ".join("".join(random_.choices("abcdefgh", k=random_.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    base = prose(1, 120)
    words = base.split()
    return {
        0: base,
        1: base,
        2: " ".join(words[:60] + ["changed"] + words[61:]),
        3: None,
        4: "",
        5: " \t\n\x0b ",
        6: "word",
        7: "WORD",
        8: prose(2, 20_000),
        9: "one two three four five six\nOne  two three FOUR five six\none two three four five seven\n\n",
        10: "one two three four five\nnaïve Ünïcode — text…\r\n",
        11: "zero one two three four five six",
        12: "loop " * 60,
        13: "123 !!! ###",
    }


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts with null languages and sources, and columns that share names with working columns."""
    rows = [(i, t, None if i % 3 else "en", None if i % 4 else "web", None, "x", None) for i, t in odd_texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
