"""Fixtures for the corpus tests. ``TOKENIZER_DIR`` points to the directory of tokenizer files."""

import functools
import os

import pytest
from tokenizers import Tokenizer

from riskloom.functions.literals import small_table
from riskloom.llm.tokenizer import DEFAULT_FILE


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from tuples and a schema."""
    return functools.partial(small_table, spark)


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory that builds a documents DataFrame from (doc_id, text) pairs."""
    return lambda rows: table(list(rows), "doc_id bigint, text string")


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_FILE}")
