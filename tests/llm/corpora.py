"""Synthetic texts for corpus tests and brute-force reference implementations of the operators."""

from __future__ import annotations

import random
import re
import string
from fractions import Fraction

import pyarrow as pa
from pyspark.sql.functions import lit

ODD_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  Words\n\n",
    "it's  they'll\t'S 'tis\r\n  indented   \n\n\nend ",
    "naïve Ünïcödé İstanbul é 日本語のテキスト 🙂👩‍👩‍👧 ١٢٣ ½",
    "no break line\u0085next\x1cfile\x00null﻿�",
    "before<|endoftext|> after <|endoftext|><|endoftext|>  <|endof",
    "1234567890" * 5 + " ... --- " + "a" * 3000 + " " * 500 + "é" * 700,
]
# Names that collide with the operators' internal columns.
CLASHING_NAMES = [
    "_work0",
    "_WORK1",
    "_place",
    "document",
    "line",
    "line_nos",
    "size",
    "copies",
    "count",
    "term",
    "position",
    "row",
    "id",
    "key",
    "node",
    "a.b",
]


def corpus(spark, texts, ids=None, **extra_columns):
    """Build a three-partition DataFrame of documents, numbered from 0 unless ``ids`` is given."""
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            **{
                name: pa.array(values, pa.string())
                for name, values in extra_columns.items()
            },
        }
    )
    return spark.createDataFrame(table).repartition(3)


def add_clashing_columns(df):
    return df.withColumns({name: lit("own") for name in CLASHING_NAMES})


def assert_clashing_columns_preserved(df):
    table = df.toArrow()
    assert all(set(table[name].to_pylist()) == {"own"} for name in CLASHING_NAMES)


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a single line of sentences made of synthetic words."""
    rng = random.Random(seed)
    words = [_make_synthetic_word(rng.randrange(vocabulary)) for _ in range(n_words)]
    return (
        " ".join(word + "." * (rng.random() < 0.1) for word in words).rstrip(".") + "."
    )


def apply_random_edits(
    text: str, n_edits: int, rng: random.Random, vocabulary: int = 5000
) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        replacement = [
            _make_synthetic_word(rng.randrange(vocabulary))
            for _ in range(rng.randrange(3))
        ]
        words[index : index + 1] = (
            replacement or words[index : index + (len(words) == 1)]
        )
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def are_similar(left: set, right: set, threshold: float) -> bool:
    return bool(left) and Fraction(len(left & right), len(left | right)) >= Fraction(
        str(threshold)
    )


def _make_synthetic_word(word_id: int) -> str:
    syllables = ["ba", "ce", "di", "fo", "gu", "la", "me", "ni", "po", "ru"]
    return "".join(syllables[int(digit)] for digit in str(word_id))
