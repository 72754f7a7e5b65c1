"""Fuzzy text matching without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    length,
    levenshtein,
    lit,
    sequence,
    sha2,
    substr,
    unhex,
    xxhash64,
)


def one_edit_apart(
    rows: DataFrame, block_keys: Sequence[str], text_col: str, match_col: str
) -> DataFrame:
    """Return the pairs of texts that share the blocking keys and have a Levenshtein distance of 1.
    Each pair appears in both orders, with the second text in ``match_col``.

    Two such texts share a pattern with a single gap: the same prefix, then at most one character,
    then the same suffix. Texts are joined only on shared patterns, and the alphabet size limits
    how many can share one, so the cost is linear in the number of texts rather than quadratic.
    """
    text, gap = col(text_col), col("_gap")
    prefix = substr(text, lit(1), gap)
    suffixes = array(substr(text, gap + 1), substr(text, gap + 2))
    # The pattern count grows with text length, so pattern rows store a digest instead of the text.
    texts = (
        rows.select(*block_keys, text_col)
        .distinct()
        .withColumn("_id", unhex(sha2(text_col, 256)))
    )
    patterns = (
        texts.withColumn("_gap", explode(sequence(lit(0), length(text))))
        .withColumn("_tail", explode(array_distinct(suffixes)))
        .select("_id", *block_keys, xxhash64(gap, prefix, "_tail").alias("_pattern"))
    )
    right_aliases = {"_id": "_other_id", text_col: match_col}
    return (
        patterns.join(
            patterns.withColumnsRenamed(right_aliases), [*block_keys, "_pattern"]
        )
        .filter(col("_id") != col("_other_id"))
        .select(*block_keys, "_id", "_other_id")
        .distinct()
        .join(texts, [*block_keys, "_id"])
        .join(texts.withColumnsRenamed(right_aliases), [*block_keys, "_other_id"])
        .filter(levenshtein(text_col, match_col, 1) == 1)
        .select(*block_keys, text_col, match_col)
    )
