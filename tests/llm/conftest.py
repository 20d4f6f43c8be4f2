"""Fixtures for the corpus operators."""

import os

import pytest

from tests.llm import made_up


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def odd_docs(spark):
    return made_up.make_documents_df(spark, made_up.EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark):
    return made_up.make_documents_df(spark, [])
