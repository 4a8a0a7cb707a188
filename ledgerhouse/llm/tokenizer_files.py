"""Locate and read JSON tokenizer files for the `tokenizers` library."""

from __future__ import annotations

import os
import string
from collections.abc import Iterable
from pathlib import Path

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
WORD_LEVEL_TOKENIZER = "word_bpe_49k.json"


def read_definition(tokenizer: str) -> str:
    """Return the contents of a tokenizer file. A bare file name is resolved against TOKENIZER_DIR.

    The contents are serialized with the tasks, so executors do not need access to the file.
    """
    path = Path(tokenizer)
    if path.name == tokenizer:
        if "TOKENIZER_DIR" not in os.environ:
            raise FileNotFoundError(
                f"give the path of {tokenizer}, or name its folder in TOKENIZER_DIR"
            )
        path = Path(os.environ["TOKENIZER_DIR"], tokenizer)
    return path.read_text(encoding="utf-8")


def get_safe_split_punctuation(special_tokens: Iterable[str]) -> str:
    """Return the punctuation characters before which text can be split without breaking a special token."""
    special_chars = set("".join(special_tokens))
    if special_chars & set(string.whitespace):
        raise ValueError("special tokens that hold white space are not supported")
    return "".join(char for char in string.punctuation if char not in special_chars)
