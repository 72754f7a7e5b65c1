"""Normalization of references and header texts."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
    trim,
    when,
)

MIN_WORD_LENGTH = 3


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def match_reference() -> Column:
    """Return ``reference`` trimmed and ASCII-uppercased for matching, or null if it is blank."""
    trimmed = trim("reference")
    return when(trimmed != "", ascii_upper(trimmed))


def normalize_reference() -> Column:
    """Reduce ``reference`` to its ASCII letters and digits, uppercased, so retyped values match."""
    return ascii_upper(regexp_replace("reference", r"\P{Alnum}", ""))


def normalize_nfc(text: Column) -> Column:
    """Normalize to Unicode NFC with Spark's bundled ICU library, avoiding a Python worker."""
    normalized = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    has_non_ascii = octet_length(text) > length(text)
    return when(has_non_ascii, normalized).otherwise(text)


def words(text: Column) -> Column:
    """Extract distinct lowercase words, defined as runs of at least three Unicode letters."""
    matches = regexp_extract_all(
        normalize_nfc(text), lit(rf"\p{{L}}{{{MIN_WORD_LENGTH},}}"), 0
    )
    return array_distinct(transform(matches, lower))
