"""Session-scoped tokenizer and PII detector fixtures."""

import pytest

from featureloom.llm import queries
from featureloom.llm.pii import PiiDetector
from featureloom.llm.pii_examples import generate_training_examples
from featureloom.llm.tables import DOCUMENTS
from featureloom.llm.tokenizing import TextEncoder, get_tokenizer_path


@pytest.fixture(scope="session")
def byte_encoder(spark):
    return TextEncoder.load(
        spark, get_tokenizer_path(queries.STORE_TOKENIZER), queries.STORE_END_ID
    )


@pytest.fixture(scope="session")
def word_encoder(spark):
    return TextEncoder.load(
        spark, get_tokenizer_path(queries.PACKING_TOKENIZER), queries.PACKING_END_ID
    )


@pytest.fixture(scope="session")
def detector(spark, tiny_data):
    return PiiDetector.fit(generate_training_examples(DOCUMENTS.read(spark, tiny_data)))
