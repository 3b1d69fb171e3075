"""Small tables for the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture()
def texts(spark):
    """Build ``doc_id, text`` plus columns named like the operators' own outputs."""

    def build(rows):
        schema = "doc_id long, text string, score string, leaks string, lines_dropped string, row string"
        return spark.createDataFrame([(i, t, "s", "l", "d", "r") for i, t in rows], schema)

    return build


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
