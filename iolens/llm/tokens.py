"""Token ids of a byte-level BPE vocabulary file.

The merge ranks are read from the file itself: in such a vocabulary the id of a piece
is its rank. Where a text holds the name of a special token, it becomes that one token.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import tiktoken

# The split rule of the byte-level BPE vocabulary.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_sign() -> dict[str, int]:
    """The file writes bytes as visible signs: printable ones as themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


@functools.cache
def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a vocabulary file, loaded once per worker process."""
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    special = {token["content"]: token["id"] for token in described["added_tokens"]}
    signs = _byte_of_sign()
    ranks = {bytes(signs[c] for c in piece): i for piece, i in described["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=_PIECES, mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: str | None, path: str) -> np.ndarray:
    """The ids of a text as unsigned 32-bit numbers; a null text has none."""
    return np.array(load_encoding(path).encode(text or "", allowed_special="all"), dtype="<u4")


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
