"""Odd documents that every text operator has to take."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, length string, kept string, spans string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, repeated and very long texts, and extra columns named like results."""
    words = "the quick brown fox jumps over the lazy dog while seven wizards quietly study maps of distant shores today".split()
    long_text = " ".join(f"{words[i % 19]}{i}" for i in range(60_000))
    texts = [None, "", " \n\t ", "x", " ".join(words * 2), " ".join(words * 2), "ÄÖ ß 日本語 😀   é", long_text, "12 34 !!! ###"]
    rows = [(i, text, "en", None, None, 0.5, "a", "b", "c") for i, text in enumerate(texts)]
    rows += [rows[4], (None, "text without an id", None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
