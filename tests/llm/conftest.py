"""Rows with odd values that every corpus operator has to stand."""

from __future__ import annotations

import pytest


@pytest.fixture()
def odd_docs(spark):
    """Copies, blank and null texts, a null key, a repeated row, and extra columns named like results."""
    words = "the quick brown fox jumps over the lazy dog and runs through the old forest until night falls again".split()
    text = " ".join(words)
    rows = [(1, text, "a"), (2, text, "a"), (3, text.upper(), None), (4, "", "b"), (5, None, "b"), (6, " \t\n", None),
            (7, "word " * 30_000, "a"), (8, "naïve 日本 ’quote’", "c"), (8, "naïve 日本 ’quote’", "c"), (None, "no key", "b"),
            (9, " ".join(reversed(words)), "c")]
    return spark.createDataFrame([(*r, 1, "x") for r in rows],
                                 "doc_id long, text string, source string, size int, Score string")
