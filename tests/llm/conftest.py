import os

import pytest

from lexitally.llm.tables import tokenizer_file


@pytest.fixture(scope="session")
def vocabulary() -> str:
    """Return the path to the byte-level tokenizer file."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizers")
    return tokenizer_file()
