import os

import pytest


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture
def odd_texts():
    """Made-up odd documents: null, empty, blank, repeated, very long, many scripts."""
    return [
        (1, None), (2, ""), (3, " \t\n"), (4, "One word"), (5, "One word"), (5, "One  word"), (6, "a  b   c\n\n d"),
        (7, "日本語 テキスト です"), (8, "long " * 30_000), (9, "x<|endoftext|>y"), (10, "it's  'll\r\n we're 12a3 ½ _x_ \x00\x1c!"), (None, "no id"),
    ]
