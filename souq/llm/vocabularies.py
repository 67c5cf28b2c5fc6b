"""Public tokenizer vocabularies, read from files that every worker can open."""

from __future__ import annotations

import json
import os
from collections.abc import Callable

import numpy as np
import tiktoken

# How byte-level vocabularies split a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_encoder(path: str) -> Callable[[str], np.ndarray]:
    """Token ids of a text under a byte-level ``.json`` vocabulary, as its own library gives them.

    The merges run in tiktoken, which is several times faster; special tokens
    written in a text are recognised as the file's library does by default.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    letters = _byte_letters()
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    ranks = {bytes(letters[c] for c in piece): i for piece, i in content["model"]["vocab"].items() if piece not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")
