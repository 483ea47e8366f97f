"""Made-up documents with the oddities that real ones have."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, lines long, name string"


def sentence(rng: random.Random, words: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    """Null, empty and blank texts, exact and near copies, shared lines and passages, one very long text."""
    rng = random.Random(5)
    base, passage = sentence(rng, 120), sentence(rng, 60)
    words = base.split()
    near = [" ".join([*words[:i], "changed", *words[i + 1 :]]) for i in (10, 50, 119)]
    found = [None, "", " \n\t ", "One.", "two words", base, base, *near, "É" * 70, "É" * 90, "x" * 300, "ab" * 400]
    found += [f"{sentence(rng, 40)}\n{passage}\n{sentence(rng, 30)}\n Footer LINE " for _ in range(12)]
    found += [sentence(rng, 20000), "naïve café\r\n漢字 😀 <s> <|endoftext|> \x01 it's", sentence(rng, 3) + "\n" * 5]
    return list(enumerate(found, start=3))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with further columns, whose names also occur inside the operators."""
    return spark.createDataFrame([(i, t, "en", None, None, "r", 1, None) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def repeated_docs(spark):
    """Rows without a ``doc_id`` and rows that occur twice."""
    return spark.createDataFrame([(None, "a b c d e f", None, None, None, None, None, None)] * 2 + [(1, "a b c d e f", "en", "s", 1, "r", 2, "n")] * 2, SCHEMA)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
