"""Helpers shared by the corpus tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a small ``documents`` frame from (doc_id, text) pairs."""

    def build(rows, **extra):
        schema = "doc_id long, text string, lang string, source string, n_chars int"
        full = [(i, t, "en", extra.get("source", f"s{k % 3}"), len(t or "")) for k, (i, t) in enumerate(rows)]
        return spark.createDataFrame(full, schema)

    return build
