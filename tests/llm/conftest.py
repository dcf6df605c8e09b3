import os

import pytest


@pytest.fixture
def table(spark):
    """Build a small table from a DDL schema and rows."""
    return lambda ddl, rows: spark.createDataFrame(rows, ddl)


@pytest.fixture(scope="session")
def tokenizers():
    """The folder with the vocabulary files of public tokenizers."""
    return os.environ["TOKENIZER_DIR"]
