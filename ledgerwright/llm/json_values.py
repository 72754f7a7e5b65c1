"""Strict JSON parsing and canonical serialization."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from typing import Any

_MAX_DEPTH = 100


def parse(text: str) -> Any:
    """Parse JSON, raising ``ValueError`` if it has no canonical form. 1.0 and 1e0 both become 1."""
    try:
        value = json.loads(
            text, parse_float=_parse_number, parse_constant=_parse_number
        )
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    if any(depth > _MAX_DEPTH for _, depth in walk(value)):
        raise ValueError("nested too deeply")
    canonical(value).encode()
    return value


def canonical(value: Any) -> str:
    """Serialize deterministically, with sorted keys, no whitespace and minimal escaping."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def walk(value: Any, depth: int = 0) -> Iterator[tuple[Any, int]]:
    """Yield a value and all of its nested values, each with its depth."""
    yield value, depth
    if isinstance(value, (dict, list)):
        for child in value.values() if isinstance(value, dict) else value:
            yield from walk(child, depth + 1)


def is_reference(value: Any) -> bool:
    """Return whether a value is ``{"$result": id}``, a reference to another call's result."""
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get("$result"), str)
    )


def _parse_number(text: str) -> int | float:
    number = float(text)
    if not math.isfinite(number):
        raise ValueError(f"{text} is not a finite number")
    return int(number) if number.is_integer() and abs(number) < 2**53 else number
