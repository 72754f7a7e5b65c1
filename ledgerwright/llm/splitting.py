"""Split text into pre-tokens at exactly the same boundaries as the tokenizer libraries.

The ``regex`` package may use a newer Unicode version than those libraries. They treat newly added
letters and digits as unassigned code points, which affects the surrounding tokens.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable
from functools import cache

import regex
from tokenizers import Regex, normalizers

Splitter = Callable[[str], list[str]]

_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}]+"
# A code point that no version of Unicode will assign.
_UNASSIGNED = "\uffff"


def make_pattern_splitter(pattern: str) -> Splitter:
    """Build a splitter that returns all full matches of ``pattern`` in a text."""
    compiled = regex.compile(pattern)
    unsupported = _find_unsupported_chars()
    # Use a single range for the supplementary planes to keep matching fast on typical text.
    bmp_chars = "".join(
        sorted(character for character in unsupported if character < _UNASSIGNED)
    )
    candidate_pattern = re.compile(f"[{bmp_chars}\U00010000-\U0010ffff]")

    def mask_unsupported(match: re.Match) -> str:
        return _UNASSIGNED if match[0] in unsupported else match[0]

    def split(text: str) -> list[str]:
        masked = (
            text if text.isascii() else candidate_pattern.sub(mask_unsupported, text)
        )
        if masked == text and not compiled.groups:
            return compiled.findall(text)
        return [
            text[match.start() : match.end()] for match in compiled.finditer(masked)
        ]

    return split


@cache
def _find_unsupported_chars() -> frozenset[str]:
    """Return letters and digits recognized by ``regex`` but not by the installed ``tokenizers``."""
    regex_chars = regex.sub(
        _NON_ALPHANUMERIC_PATTERN, "", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    tokenizer_chars = normalizers.Replace(
        Regex(_NON_ALPHANUMERIC_PATTERN), ""
    ).normalize_str(regex_chars)
    return frozenset(regex_chars) - frozenset(tokenizer_chars)
