import pytest
from tokenizers import Tokenizer

from priceloom.llm.support.subwords import Encoder, default_tokenizer


@pytest.fixture(scope="session")
def encoder() -> Encoder:
    return Encoder(default_tokenizer(), end_id=1)


@pytest.fixture(scope="session")
def plain_ids():
    """Reference encoder that tokenizes a whole text in one call and appends the end-of-text token id."""
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
