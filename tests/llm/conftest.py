"""Rows that text tables hold sooner or later: nulls, empty and very long
texts, ties and repeated rows, and columns whose names clash with the
operators' own."""

from __future__ import annotations

import pytest

LONG = "The same old story. " * 20_000


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [
        (1, "Alpha beta gamma delta.", "en"),
        (2, "Alpha beta gamma delta.", None),
        (2, "Alpha beta gamma delta.", None),
        (3, "", "en"),
        (4, None, "en"),
        (5, LONG, "en"),
        (6, " \t\n ", "fr"),
        (None, "Alpha beta gamma delta.", "fr"),
        (None, None, None),
        (9, "日本語 Ünï 😀 \U0001f600", "ja"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    clashing = ("id", "row", "part", "hit", "digest", "score", "n", "_found", "_dropped_id", "fingerprint", "label", "_sha")
    return df.selectExpr("*", *(f"'own' AS {c}" for c in clashing))


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
