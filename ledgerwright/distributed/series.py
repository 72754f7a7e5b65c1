"""Gap filling for sparse time series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    lit,
    row_number,
    sequence,
    when,
)


def fill_with_zeros(
    totals: DataFrame,
    group: Sequence[str],
    step: str,
    last: int | date,
    first: int | date | None = None,
) -> DataFrame:
    """Fill each group's missing periods or days through ``last`` with rows of zeros.

    Each series starts at ``first`` if given, otherwise at the group's first row. ``totals`` has
    one row per group and step, so window sizes are bounded by the calendar. The output stays
    partitioned by group for the running calculations that usually follow.
    """
    window = Window.partitionBy(*group).orderBy(step)
    start = col(step)
    if first is not None:
        start = when(row_number().over(window) == 1, lit(first)).otherwise(start)
    end = coalesce(lead(step).over(window) - 1, lit(last))
    value_cols = [name for name in totals.columns if name not in (*group, step)]
    is_original_row = col("_step") == col(step)
    return (
        totals.withColumn("_steps", sequence(start, end))
        .withColumn("_step", explode("_steps"))
        .select(
            *group,
            col("_step").alias(step),
            *[
                when(is_original_row, col(name)).otherwise(0).alias(name)
                for name in value_cols
            ],
        )
    )
