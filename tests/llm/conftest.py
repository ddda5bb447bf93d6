import os

import pytest
import tokenizers

from pairloom.llm.queries import TOKENIZER_FILE
from pairloom.llm.tokenization import Tokenizer


@pytest.fixture
def tokenizer():
    return Tokenizer.named(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that maps a whole text to token IDs using ``tokenizers``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    reference_tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
