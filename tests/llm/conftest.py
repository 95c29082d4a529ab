import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    """Folder holding the public tokenizer files."""
    return os.environ["TOKENIZER_DIR"]
