import os

import pytest
from tokenizers import Tokenizer

from floorcast.llm import queries
from floorcast.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder that holds {queries.TOKENIZER_FILE}"
        )
    return queries.corpus_vocabulary()


@pytest.fixture(scope="session")
def ids_of(vocabulary):
    """Return a reference encoder that calls the tokenizer library directly and appends the EOS ID."""
    tokenizer = Tokenizer.from_file(vocabulary.path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
