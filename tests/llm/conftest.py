import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tideline.llm import jobs


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def library(tokenizer_dir) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_dir / jobs.TOKENIZER_FILE))
