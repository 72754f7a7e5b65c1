"""Hot key isolation, so that all other keys can use a cheaper plan.

Chained aggregations tolerate skew because each does a partial aggregation before shuffling, but
each needs its own shuffle. Repartitioning by the common key needs only one shuffle, but sends all
rows of a hot key to one task. A count that reads only the key columns determines which plan each
key uses and how many tasks are needed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from ledgerwright.distributed.joins import first_per_key
from ledgerwright.session import shuffle_partitions

ROWS_PER_TASK = 250_000

_BUCKETS_PER_PARTITION = 64


def apply_per_key(
    rows: DataFrame,
    key: str | Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to hot and regular keys separately.

    ``transform`` must never combine rows with different keys.
    """
    key_cols = [key] if isinstance(key, str) else key
    regular_rows, hot_rows, regular_count = _split_hot_keys(rows, key_cols)
    result = transform(spread(regular_rows, key_cols, regular_count))
    return result if hot_rows is None else result.unionByName(transform(hot_rows))


def deduplicate_and_sort(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate rows and sort them by ``order``, then ``key``, into balanced partitions.

    Rows with the same ``key`` must be exact duplicates.
    """
    regular_rows, hot_rows, _ = _split_hot_keys(rows, key)
    partially_deduped = (
        regular_rows
        if hot_rows is None
        else regular_rows.unionByName(hot_rows.distinct())
    )
    sort_cols = [*order, *key]
    # A single sort handles both deduplication and output ordering.
    deduped = first_per_key(
        partially_deduped.repartitionByRange(*sort_cols), sort_cols, *key
    )
    return deduped.sortWithinPartitions(*sort_cols)


def spread(rows: DataFrame, key: Sequence[str], size: int) -> DataFrame:
    """Repartition ``size`` rows by key, targeting at most about ``ROWS_PER_TASK`` rows per task.

    Spark sizes partitions by compressed bytes, far less than the rows occupy in a hash table, and
    never exceeds the configured shuffle partition count. It is therefore only left to choose the
    partition count for small inputs.
    """
    spark = rows.sparkSession
    num_tasks = math.ceil(size / ROWS_PER_TASK)
    num_partitions = shuffle_partitions(spark)
    if num_tasks <= min(num_partitions, spark.sparkContext.defaultParallelism):
        return rows.repartition(*key)
    return rows.repartition(max(num_tasks, num_partitions), *key)


def _split_hot_keys(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame | None, int]:
    """Return the regular-key rows, the hot-key rows (or None), and the regular row count.

    A key is hot if it could fill half a partition or a whole task.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    num_buckets = num_partitions * _BUCKETS_PER_PARTITION
    bucket = pmod(xxhash64(*key), lit(num_buckets))
    counts = dict(rows.groupBy(bucket.alias("bucket")).count().collect())
    total_count = sum(counts.values())
    threshold = min(
        total_count / (2 * num_partitions), total_count / num_buckets + ROWS_PER_TASK
    )
    hot_buckets = [
        bucket_id for bucket_id, count in counts.items() if count > threshold
    ]
    if not hot_buckets:
        return rows, None, total_count
    is_hot = bucket.isin(hot_buckets)
    return (
        rows.filter(~is_hot),
        rows.filter(is_hot),
        total_count - sum(map(counts.get, hot_buckets)),
    )
