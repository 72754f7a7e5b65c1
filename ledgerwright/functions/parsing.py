"""Strict parsing of raw input text. Spark's casts and JSON reader are too permissive alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit, md5, regexp_replace, when

from ledgerwright.functions.conditions import holds
from ledgerwright.functions.money import AMOUNT_TYPE

# Required text format for each column type.
_FORMATS = {
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    AMOUNT_TYPE: r"-?[0-9]{1,16}(\.[0-9]{1,2})?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Anchored at the end of the previous match. Group 1 captures complete strings and punctuation,
# and group 2 captures the next number.
_NEXT_JSON_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_value(text: Column, sql_type: str) -> Column:
    """Parse text as ``sql_type``, returning null if it is malformed or out of range."""
    if sql_type == "string":
        return text
    return when(matches_pattern(text, _FORMATS[sql_type]), text.try_cast(sql_type))


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object.

    Spark stops parsing after the first value. To detect trailing content, the text is wrapped in
    an array and followed by a sentinel that it cannot contain: its own digest. The sentinel must
    parse as the second element.
    """
    sentinel = md5(text)
    json_array = concat(lit("["), text, lit(',{"marker":"'), sentinel, lit('"}]'))
    items = from_json(json_array, "array<struct<marker:string>>", _STANDARD_JSON)
    return holds(text.rlike(r"\A[ \t\r\n]*\{") & (get(items, 1)["marker"] == sentinel))


def parse_json(text: Column, schema: str) -> Column:
    """Parse JSON into a struct of strings, preserving number formatting (10.50 stays 10.50)."""
    numbers_quoted = regexp_replace(text, _NEXT_JSON_NUMBER, '$1"$2"')
    return from_json(numbers_quoted, schema, _STANDARD_JSON)
