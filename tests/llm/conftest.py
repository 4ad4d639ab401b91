import os
from pathlib import Path

import pytest
import tokenizers

from hirelake.llm.tokens import Tokenizer


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder with the tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def tokenizer(tokenizer_dir):
    return Tokenizer.load(folder=str(tokenizer_dir))


@pytest.fixture(scope="session")
def plain_ids(tokenizer):
    """Return a function that encodes a full text directly with the ``tokenizers`` library."""
    reference_tokenizer = tokenizers.Tokenizer.from_str(tokenizer.definition)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="session")
def sample_dir(sample_data):
    return str(sample_data / "sf0.01")
