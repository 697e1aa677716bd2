"""Fixtures for the text operators."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents with a null, an empty text, repeats and a clashing column name."""
    long = "word " * 20_000 + "end"
    rows = [(1, "Plain words here."), (2, None), (3, ""), (4, "   \n\t "), (5, long), (6, "Plain words here."),
            (6, "Plain words here."), (None, "No id at all."), (7, "éÉ ΣΣ \U0001f600\U0001f600 123 ²Ⅷ")]
    return spark.createDataFrame([(i, t, "x", "y", None) for i, t in rows],
                                 "doc_id long, text string, found string, row string, score double")
