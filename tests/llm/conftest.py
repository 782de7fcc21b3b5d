"""Helpers shared by the corpus tests."""

from __future__ import annotations

import pytest

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture()
def documents(spark):
    """Build a documents table from texts, or from (doc_id, text, source) rows."""

    def build(rows):
        full = []
        for i, row in enumerate(rows):
            doc_id, text, source = row if isinstance(row, tuple) else (i, row, "web")
            full.append((doc_id, text, "en", source, None if text is None else len(text)))
        return spark.createDataFrame(full, DOCUMENT_SCHEMA)

    return build
