"""Read vocabulary files for byte-level tokenizers."""

from __future__ import annotations

import base64
import os
from pathlib import Path

# Pre-tokenization regex used by GPT-2-style byte-level tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def resolve_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return a file's path in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "pass tokenizer_dir or set the environment variable TOKENIZER_DIR"
        )
    return Path(directory, filename)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file as a map from token bytes to ID, which is also the merge rank."""
    ranks = {}
    for line in filter(None, Path(path).read_bytes().splitlines()):
        token, rank = line.split()
        ranks[base64.b64decode(token)] = int(rank)
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} is not byte-level: some byte has no token")
    return ranks
