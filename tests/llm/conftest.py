"""Fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder that holds the tokenizers.", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def small_batches(spark):
    """Reduce the Arrow batch size so that small corpora span many blocks and shards."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
