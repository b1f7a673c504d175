import os

import pytest
from tokenizers import Tokenizer

from priceloom.llm.tokenizer import DEFAULT_TOKENIZER_FILE, Encoder


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of the tokenizer files")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def encoder(tokenizer_dir):
    return Encoder()


@pytest.fixture(scope="session")
def library_ids(tokenizer_dir):
    """Return a function that computes reference token IDs with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, DEFAULT_TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
