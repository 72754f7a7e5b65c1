"""FIFO and LIFO allocation of payments to bills, including partial allocations.

Allocation needs no iteration. Running totals map each bill and payment to an interval of
cumulative amounts, and a payment clears the bills whose intervals overlap its own.

Both ``clear`` functions take rows with an ``is_bill`` flag and a positive ``amount``. They return
one row per ``bill`` and ``payment`` pair (structs of the ``order`` columns and the amount), with
the allocated amount in ``applied``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, greatest, least, lit, struct, when

from ledgerwright.distributed.ordered import (
    preceding_max,
    with_window_measures,
    previous_non_null,
    running_sum,
)
from ledgerwright.functions.money import AMOUNT_TYPE, TOTAL_TYPE, difference


def clear_oldest_first(
    rows: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Allocate each payment to the oldest open bills (FIFO), including bills that follow it."""
    with_totals = with_window_measures(
        rows, [*group, "is_bill"], order, end=running_sum("amount")
    )
    bounds = {"start": difference("end", "amount"), "end": col("end").cast(TOTAL_TYPE)}
    return _find_overlaps(with_totals.withColumns(bounds), group, order)


def clear_latest_first(
    rows: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Allocate payments, newest first, to the latest open bills that precede them (LIFO).

    In that order, the running maximum of billed minus paid is the amount that is never cleared,
    so it is excluded from the bill intervals.
    """
    is_bill = col("is_bill")
    amount = col("amount")
    billed, paid = col("billed"), col("paid")
    desc_order = [desc(name) for name in order]
    with_totals = with_window_measures(
        rows,
        group,
        desc_order,
        billed=running_sum(when(is_bill, amount)),
        paid=running_sum(when(~is_bill, amount)),
    )
    with_excess = with_window_measures(
        with_totals, group, desc_order, excess=preceding_max(billed - paid)
    )
    unpaid_before = greatest("excess", lit(0))
    unpaid = greatest(unpaid_before, billed - paid)
    bounds = {
        "start": difference(
            when(is_bill, billed - unpaid_before).otherwise(paid), amount
        ),
        "end": when(is_bill, billed - unpaid).otherwise(paid).cast(TOTAL_TYPE),
    }
    return _find_overlaps(
        with_excess.withColumns(bounds).filter(col("start") < col("end")), group, order
    )


def match_payments_to_bills(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], bill: Column
) -> DataFrame:
    """Match each payment, in order, to the latest preceding unmatched ``bill`` in its group.

    This is bracket matching: at each nesting depth, a payment directly follows its bill.
    Unmatched payments are dropped.
    """
    is_bill = col("is_bill")
    with_depth = with_window_measures(
        rows, group, order, depth=running_sum(when(is_bill, 1).otherwise(-1))
    )
    depth_aligned = with_depth.withColumn("depth", col("depth") - is_bill.cast("int"))
    paired = with_window_measures(
        depth_aligned,
        [*group, "depth"],
        order,
        bill=previous_non_null(when(is_bill, bill)),
    )
    return paired.filter(~is_bill & col("bill").isNotNull()).drop("depth")


def _find_overlaps(
    intervals: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Find bill and payment overlaps with a sweep line. Every overlap begins at the start of one of
    its two intervals, so tracking the latest interval on each side finds it exactly once.
    """
    row = struct(*order, "amount", "end")
    candidates = with_window_measures(
        intervals.select(*group, *order, "is_bill", "amount", "start", "end"),
        group,
        ["start", "is_bill"],
        bill=previous_non_null(when(col("is_bill"), row), includes_own=True),
        payment=previous_non_null(when(~col("is_bill"), row), includes_own=True),
    )
    overlap = least("bill.end", "payment.end") - col("start")
    return (
        candidates.dropna(subset=["bill", "payment"])
        .select(*group, "bill", "payment", overlap.alias("applied"))
        .filter(col("applied") > 0)
        .withColumn("applied", col("applied").cast(AMOUNT_TYPE))
    )
