import os
from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from runsieve.llm.presets import VOCABULARY_FILE


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str | None], list[int]]:
    """Return a function that encodes a full text to token IDs directly with `tokenizers`."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
