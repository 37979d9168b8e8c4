import os

import pytest


@pytest.fixture(scope="session")
def rank_folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder with the rank files")
    return os.environ["TOKENIZER_DIR"]
