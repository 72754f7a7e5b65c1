"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    split,
    struct,
    transform,
    translate,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def utf8_text() -> Column:
    """Cast ``text`` to UTF-8 bytes for processing in tasks, keeping the column name."""
    return text_or_empty().cast("binary").alias("text")


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def lines(text: Column) -> Column:
    return split(text, "\n")


def lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> Column:
    """Return a composite key to identify and sort documents, even with null or duplicate ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(name for i in count() if (name := f"_work{i}") not in existing_names)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    temp_name = temp_column_name(df)
    df = df.withColumn(temp_name, struct_col)
    field_cols = {
        field: col(temp_name)[field] for field in df.schema[temp_name].dataType.names
    }
    return df.withColumns(field_cols).drop(temp_name)
