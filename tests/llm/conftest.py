"""Small invented corpora for the tests of this folder."""

from __future__ import annotations

import os
import random

import pytest

COLUMNS = "doc_id long, text string, spans string, width int"  # the last two clash with names used inside jobs


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple]:
    """Nulls, empty and blank texts, repeated rows, other scripts, and one very long word."""
    texts = [None, "", " ", "a  b", "\n\n x \n", "\x85 y", "日本語 テスト 😀", "x" * 3000 + " end", "<s> </s> <|endoftext|> it's", "one two three",
             "one two three", "It's  the end.\n\nOf  it \t all ", "▁ x▁▁y"]
    rows = [(i, t, "other", 7) for i, t in enumerate(texts)]
    return [*rows, rows[9], rows[11]]


@pytest.fixture(scope="session")
def prose() -> list[str]:
    """Forty invented texts of 30 to 300 words."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("aeiourstnlm", k=rng.randint(2, 9))) for _ in range(900)]
    return [" ".join(rng.choices(vocabulary, k=rng.randint(30, 300))) for _ in range(40)]


@pytest.fixture
def frame(spark):
    """Make a table of documents from rows of ``COLUMNS``."""
    return lambda rows: spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def tokenizer_file():
    """Path of a tokenizer file below TOKENIZER_DIR."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return lambda name: os.path.join(folder, name)
