"""Skew-tolerant joins between rows and their per-key aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    last,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from ledgerwright.session import shuffle_partitions

_BITMAP_WORDS = 2**20


def join_back(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``summary`` with one row per key, using null-safe equality.

    In a plain equi-join with an aggregate, Spark reuses the aggregate's partitioning and cannot
    split a hot key. Null-safe keys force a new shuffle of the summary, so adaptive query execution
    (AQE) either broadcasts it, if its runtime size is small, or splits the skewed partitions.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(summary.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def split_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be in ``lookup`` and the rest, without shuffling them.

    The lookup keys are hashed into a fixed-size bitmap (a single-hash Bloom filter), which can be
    broadcast regardless of key count. There are no false negatives, but the false positive rate
    rises as the bitmap fills. The key columns must have the same types on both sides.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS)).alias("_word")
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key_hash, 64).cast("int")
    )
    bitmap = lookup.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    joined = rows.select("*", word_index).join(broadcast(bitmap), "_word", "left")
    is_set = coalesce("_bits", lit(0)).bitwiseAND(mask) != 0
    return joined.filter(is_set).select(*rows.columns), joined.filter(~is_set).select(
        *rows.columns
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_salt: int = 64
) -> DataFrame:
    """Run a salted inner join that spreads hot keys across tasks and keeps every matching pair.

    AQE detects skew from input size, so it misses keys with few rows but high fan-out. Each key's
    right rows are hashed into salt buckets of about ``rows_per_salt`` rows, capped at one bucket
    per shuffle partition, and its left rows are replicated to every bucket.
    """
    num_partitions = shuffle_partitions(left.sparkSession)
    num_salts = least(ceil(count("*") / rows_per_salt), lit(num_partitions))
    salt_counts = right.groupBy(*keys).agg(num_salts.alias("_piece"))
    left_salt = explode(sequence(lit(0), col("_piece") - 1))
    right_salt = pmod(xxhash64(*right.columns), "_piece")
    left, right = (
        join_back(rows, salt_counts, keys)
        .withColumn("_piece", salt)
        .repartition(num_partitions, *keys, "_piece")
        for rows, salt in [(left, left_salt), (right, right_salt)]
    )
    return left.join(right, [*keys, "_piece"]).drop("_piece")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark applies the limit in every task before the shuffle, so a hot key sends one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    rank_col = "_place" + "_" * max(map(len, rows.columns))
    return (
        rows.withColumn(rank_col, row_number).filter(col(rank_col) == 1).drop(rank_col)
    )


def join_as_of_day(
    rows: DataFrame, events: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Left join each row to the latest event for its key on or before its date (as-of join).

    ``events`` has one row per key and date; a null date means effective from the beginning. Event
    values must be non-null, so wrap nullable ones in a struct. The lookup runs over each key's
    distinct dates, so the window size is bounded by the calendar rather than the key's row count.
    """
    value_cols = [name for name in events.columns if name not in (key, date_col)]
    lookup_dates = rows.select(key, date_col).distinct().withColumn("_asked", lit(True))
    window = (
        Window.partitionBy(key)
        .orderBy(date_col, col("_asked").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    as_of_values = (
        lookup_dates.unionByName(events, allowMissingColumns=True)
        .withColumns(
            {name: last(name, ignorenulls=True).over(window) for name in value_cols}
        )
        .filter("_asked")
        .drop("_asked")
    )
    return join_back(rows, as_of_values, [key, date_col], "left")
