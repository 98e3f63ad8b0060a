"""Documents made up for the corpus tests: odd texts, copies, and columns whose names clash."""

from __future__ import annotations

import pytest
from texts import prose

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, score string, fp string"

@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds a documents table from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    def build(rows):
        rows = [(r[0], r[1], None, r[2] if len(r) > 2 else "a", len(r[1] or ""), "x", None, "y") for r in rows]
        return spark.createDataFrame(rows, COLUMNS).repartition(3)
    return build


@pytest.fixture(scope="session")
def odd_texts():
    return [(1, None), (2, ""), (3, " \t\n "), (4, "one"), (5, "é ü 漢字 \u00a0x"), (6, prose(30_000, 1)), (7, "a\n\na\nb\na"),
            (8, "same text here"), (9, "same text here"), (9, "same text here"), (-5, "x " * 40)]
