"""Small made-up corpora for the operators' tests."""

from __future__ import annotations

import os

import pytest

# Rows with a NULL text, an empty one, copies, a very long text, and columns whose names clash with results.
SCHEMA = "doc_id long, text string, lang string, score string, kept string, part int, length string"


def corpus(spark, texts, lang="en", first=0):
    return spark.createDataFrame([(first + k, t, lang, "own", "own", 7, "own") for k, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="session")
def odd_texts():
    long = " ".join(f"word{k % 997} and{k % 13}" for k in range(30_000))
    return [None, "", "  ", "one", "one", "one two three", "One two, three.", long, long, "ñandú — ok\n\nok", "x" * 5000, None]


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
