"""Running totals, row numbers and lag/lead values for groups of any size.

A standard window sorts each whole group in one task. This module range-partitions the rows into
blocks of similar size, evaluates the window within each block, and combines the result with a
carry value from the group's other blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    when,
)

from ledgerwright.distributed.joins import join_back
from ledgerwright.functions.money import as_column, zero_if_null
from ledgerwright.sources.scratch import partition_bucket_value, materialize

_BLOCK = "_block"
_POSITION = "_position"
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_POSITIONS_PER_BLOCK = 2**33


class WindowMeasure(Protocol):
    """A window calculation over preceding or following rows that can be computed block by block."""

    def of_block(self) -> Column:
        """Return the aggregate that one block contributes to the rows of other blocks."""

    def carried(self, block_agg: Column, block_window: WindowSpec) -> Column:
        """Combine the aggregates of the group's other blocks into this block's carry value."""

    def of_row(self, carry: Column, row_window: WindowSpec) -> Column:
        """Compute the per-row result from this block's rows and its carry value."""


@dataclass(frozen=True)
class _RunningSum:
    value: Column

    def of_block(self) -> Column:
        return F.sum(self.value)

    def carried(self, block_agg: Column, block_window: WindowSpec) -> Column:
        return F.sum(block_agg).over(
            _cumulative_frame(block_window.orderBy(_BLOCK), -1)
        )

    def of_row(self, carry: Column, row_window: WindowSpec) -> Column:
        within_block = F.sum(self.value).over(
            _cumulative_frame(row_window.orderBy(_POSITION), 0)
        )
        return zero_if_null(within_block) + zero_if_null(carry)


@dataclass(frozen=True)
class _PrecedingMax:
    value: Column

    def of_block(self) -> Column:
        return F.max(self.value)

    def carried(self, block_agg: Column, block_window: WindowSpec) -> Column:
        return F.max(block_agg).over(
            _cumulative_frame(block_window.orderBy(_BLOCK), -1)
        )

    def of_row(self, carry: Column, row_window: WindowSpec) -> Column:
        return greatest(
            F.max(self.value).over(
                _cumulative_frame(row_window.orderBy(_POSITION), -1)
            ),
            carry,
        )


@dataclass(frozen=True)
class _NearestNonNull:
    value: Column
    looks_back: bool
    includes_own: bool

    def of_block(self) -> Column:
        agg_func = max_by if self.looks_back else min_by
        return agg_func(self.value, when(self.value.isNotNull(), col(_POSITION)))

    def carried(self, block_agg: Column, block_window: WindowSpec) -> Column:
        return self._last(block_agg, block_window, _BLOCK, -1)

    def of_row(self, carry: Column, row_window: WindowSpec) -> Column:
        end = 0 if self.includes_own else -1
        return coalesce(self._last(self.value, row_window, _POSITION, end), carry)

    def _last(
        self, value: Column, window: WindowSpec, order_col: str, end: int
    ) -> Column:
        ordering = asc(order_col) if self.looks_back else desc(order_col)
        return last(value, ignorenulls=True).over(
            _cumulative_frame(window.orderBy(ordering), end)
        )


def _cumulative_frame(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def running_sum(value: Column | str) -> WindowMeasure:
    """Return the group's cumulative sum through the current row, treating nulls as 0."""
    return _RunningSum(as_column(value))


def row_number() -> WindowMeasure:
    """Return the 1-based row number within the group, as a bigint."""
    return _RunningSum(lit(1))


def preceding_max(value: Column | str) -> WindowMeasure:
    """Return the maximum value over the preceding rows."""
    return _PrecedingMax(as_column(value))


def previous_non_null(value: Column | str, includes_own: bool = False) -> WindowMeasure:
    """Return the last non-null value before the current row (inclusive if ``includes_own``)."""
    return _NearestNonNull(as_column(value), looks_back=True, includes_own=includes_own)


def next_non_null(value: Column | str, includes_own: bool = False) -> WindowMeasure:
    """Return the first non-null value after the current row (inclusive if ``includes_own``)."""
    return _NearestNonNull(
        as_column(value), looks_back=False, includes_own=includes_own
    )


def with_window_measures(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed over each group's rows in the given order.

    If ``group`` is empty, all rows form one group. Block boundaries are sampled, so the blocks are
    materialized before being reused; the result does not depend on the boundaries. The blocks are
    written bucketed, so range partitioning is the only shuffle of the rows.
    """
    block_id = partition_bucket_value(rows.sparkSession)
    bucketed = materialize(
        rows.repartitionByRange(*group, *order)
        .sortWithinPartitions(*group, *order)
        .withColumns({_BLOCK: block_id, _POSITION: monotonically_increasing_id()}),
        bucket_by=_BLOCK,
    )
    carries = broadcast(_compute_block_carries(bucketed, group, measures))
    row_window = Window.partitionBy(_BLOCK, *group)
    return join_back(bucketed, carries, [_BLOCK, *group], "left").select(
        *rows.columns,
        *[
            measure.of_row(col(f"_carried_{name}"), row_window).alias(name)
            for name, measure in measures.items()
        ],
    )


def _compute_block_carries(
    bucketed: DataFrame, group: Sequence[str], measures: dict[str, WindowMeasure]
) -> DataFrame:
    """Compute each block's carry values for the groups that may span multiple blocks.

    Such a group must be the first group of some block, so the result has at most two rows per
    block regardless of the input size.
    """
    if group:
        is_block_start = col(_POSITION) % _POSITIONS_PER_BLOCK == 0
        first_groups = bucketed.filter(is_block_start).select(*group)
        bucketed = join_back(bucketed, broadcast(first_groups), group, "left_semi")
    block_window = Window.partitionBy(*group)
    carry_measures = {f"_carried_{name}": measure for name, measure in measures.items()}
    block_aggs = bucketed.groupBy(_BLOCK, *group).agg(
        *[measure.of_block().alias(name) for name, measure in carry_measures.items()]
    )
    return block_aggs.withColumns(
        {
            name: measure.carried(col(name), block_window)
            for name, measure in carry_measures.items()
        }
    )
