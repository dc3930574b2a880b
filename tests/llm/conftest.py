"""Fixtures for the tokenizer and for edge-case documents that every operator must handle."""

import os

import pytest
from tokenizers import Tokenizer

from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df


@pytest.fixture
def odd_docs(spark):
    """Return edge-case documents with IDs from 0 and extra columns that collide with operators' column names."""
    colliding_cols = (
        "row",
        "key",
        "site",
        "node",
        "chunk",
        "score",
        "label",
        "fingerprint",
        "ids",
        "_hash",
    )
    return make_documents_df(spark, EDGE_CASE_TEXTS).selectExpr(
        "*", *(f"'extra' AS {name}" for name in colliding_cols)
    )


@pytest.fixture
def no_docs(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


@pytest.fixture(scope="session")
def tokenizer(tokenizer_path) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that small shuffles span several partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
