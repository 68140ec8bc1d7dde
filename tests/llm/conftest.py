import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents
from touchline.llm.tokenizer import get_vocabulary_path


@pytest.fixture(scope="session")
def odd_documents(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that converts a full text to token ids with the ``tokenizers`` library."""
    tokenizer_cache = {}

    def encode(name: str, text: str | None) -> list[int]:
        if name not in tokenizer_cache:
            tokenizer_cache[name] = Tokenizer.from_file(get_vocabulary_path(name))
            tokenizer_cache[name].encode_special_tokens = True
        return tokenizer_cache[name].encode(text or "", add_special_tokens=False).ids

    return encode
