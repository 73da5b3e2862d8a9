"""Shared fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from likemind.llm.tokenization import EncodingConfig, resolve_vocabulary_path
from likemind.storage import materialize
from tests.llm.corpus import CLASHING_NAMES, EDGE_CASE_ROWS, SCHEMA
from tests.support import frame


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge-case documents: NULLs in every column, empty and long texts, duplicate rows and ids, and column name collisions."""
    return materialize(
        frame(spark, SCHEMA, EDGE_CASE_ROWS).withColumns(
            dict.fromkeys(CLASHING_NAMES, F.lit("mine"))
        )
    )


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return materialize(odd_docs.where("false"))


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        str(resolve_vocabulary_path(EncodingConfig().tokenizer_file))
    )
