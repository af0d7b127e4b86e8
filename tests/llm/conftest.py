"""Small tables for the training-data operators."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Build a documents table from (id, text) or (id, text, lang, source) rows.

    It carries columns whose names operators use themselves.
    """

    def build(rows):
        full = [(*row, *(None, None)[len(row) - 2 :], len(row[1] or "")) for row in rows]
        df = spark.createDataFrame(full, DOCUMENTS)
        return df.selectExpr("*", "n_chars AS size", "text AS digest", "doc_id + 1 AS id", "source AS rank", "lang AS fingerprint")

    return build
