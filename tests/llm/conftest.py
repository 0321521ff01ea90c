"""Small document tables for the text operators; all texts and personal data are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, part string, size string, fingerprint string, _text string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeiourstlnm", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    long = prose(1, 4_000)
    return {1: prose(2, 80), 2: prose(2, 80), 3: prose(2, 79) + " changed", 4: None, 5: "", 6: " \n\t ", 7: "one", 8: "ÉTÉ  café\x0b日本 🎈",
            9: long, 10: prose(3, 50) + " " + prose(2, 40), 11: "x" * 70_000, 12: "call +1 (555) 010-9999 or mail a.b@example.org",
            13: "same line\nsame line\n#$ 1.2.3.4", 14: long[:9_000]}


@pytest.fixture(scope="session")
def odd_docs(spark, texts):
    """The texts with repeated rows, a row without an id, nulls and columns whose names operators might use."""
    rows = [(k, t, None if k % 5 == 0 else "xx", None if k % 4 == 0 else f"s{k % 3}", None, "p", "s", "f", "t") for k, t in texts.items()]
    return spark.createDataFrame([*rows, rows[0], rows[0], (None, "no id here", None, None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
