"""Exact medians and percentiles of groups too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, posexplode, when

from ledgerwright.distributed.joins import join_back
from ledgerwright.sources.scratch import materialize

# The relative rank error of an approximate quantile is at most 1 / _ACCURACY.
_ACCURACY = 10_000
_MARGIN = 3 / _ACCURACY


def lower_median(
    rows: DataFrame, group: str, value_col: str, output_col: str
) -> DataFrame:
    """Return each group's non-null ``count`` n and its lower median, at rank ceil(n / 2)."""
    return lower_percentiles(rows, group, value_col, output_col, [50]).drop(
        "percentile"
    )


def lower_percentiles(
    rows: DataFrame,
    group: str,
    value_col: str,
    output_col: str,
    percentiles: Sequence[int],
) -> DataFrame:
    """Return the non-null ``count`` and nearest-rank value for each group and ``percentile``.

    A quantile sketch over doubles finds narrow bounds guaranteed to contain the value. A second
    pass counts each exact value within the bounds and collapses the rest into two buckets, so
    only a small fraction of each group is shuffled and sorted. ``rows`` is read twice.

    The bounds and the result are materialized so that Spark knows their size and can join them
    to the rows without a shuffle.
    """
    rows = rows.filter(col(value_col).isNotNull())
    as_double = col(value_col).cast("double")
    quantiles = [
        min(max(p / 100 + offset, 0.0), 1.0)
        for p in percentiles
        for offset in (-_MARGIN, _MARGIN)
    ]
    bounds = materialize(
        rows.groupBy(group).agg(
            percentile_approx(as_double, quantiles, _ACCURACY).alias("_ends")
        )
    )
    low, high = (col("_ends")[2 * col("_nth") + bound_index] for bound_index in (0, 1))
    zone = when(as_double < low, -1).when(as_double > high, 1).otherwise(0)
    counts = (
        join_back(rows, bounds, [group])
        .select("*", posexplode(lit(list(percentiles))).alias("_nth", "percentile"))
        .withColumn("_zone", zone)
        .groupBy(
            group,
            "percentile",
            "_zone",
            when(col("_zone") == 0, col(value_col)).alias(output_col),
        )
        .count()
    )
    group_window = Window.partitionBy(group, "percentile")
    running_count = F.sum("count").over(group_window.orderBy("_zone", output_col))
    return materialize(
        counts.withColumns(
            {"_reached": running_count, "count": F.sum("count").over(group_window)}
        )
        .filter(col("_reached") * 100 >= col("count") * col("percentile"))
        .groupBy(group, "percentile", "count")
        .agg(F.min(output_col).alias(output_col))
    )
