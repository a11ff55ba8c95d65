import pytest


@pytest.fixture(scope="session")
def tokenizer_file():
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
