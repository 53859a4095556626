import pytest

from riskloom.llm.queries import LOSSLESS_TOKENIZER
from riskloom.llm.tokenization import load_tokenizer

pytest.register_assert_rewrite("tests.llm.builders")


@pytest.fixture(scope="session")
def lossless_tokenizer(spark):
    return load_tokenizer(spark, LOSSLESS_TOKENIZER)
