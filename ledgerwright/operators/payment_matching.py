"""Propose matching bills for payments that have no usable reference.

The ledger has no customer or supplier ids. A payment is booked to the same company, account, cost
center and profit center as its bill, so those four form a proxy key for the business partner.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_get,
    col,
    collect_list,
    count_if,
    datediff,
    explode,
    floor,
    inline,
    least,
    lit,
    log,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from ledgerwright.distributed.clearing import (
    clear_latest_first,
    match_payments_to_bills,
)
from ledgerwright.distributed.joins import first_per_key, join_back
from ledgerwright.distributed.ordered import (
    next_non_null,
    with_window_measures,
    row_number,
    running_sum,
)
from ledgerwright.functions.lines import (
    PAYABLES,
    RECEIVABLES,
    is_debit_or_credit,
    is_debit,
    is_positive,
    has_fs_line_item,
)
from ledgerwright.functions.money import (
    AMOUNT_TYPE,
    difference,
    zero_if_null,
    sum_amount,
)
from ledgerwright.functions.text import match_reference
from ledgerwright.ledger import Ledger
from ledgerwright.operators.cleaning import distinct_lines, union_all
from ledgerwright.sources.scratch import materialize
from ledgerwright.tables import LINE_KEY

_PARTNER_KEY = [
    "company_code_key",
    "gl_account_key",
    "cost_center_key",
    "profit_center_key",
]
# Bills sort before payments on the same date.
_CHRONOLOGICAL_ORDER = ["posting_date", "is_payment", *LINE_KEY]
# Bill combinations are drawn from a sliding window of this many consecutive open bills.
_NEIGHBOUR_WINDOW_SIZE = 6
# Tolerance matching searches this many amount buckets on either side of a payment's bucket.
_BUCKETS_PER_TOLERANCE = 4


def unreferenced_payment_matching(
    ledger: Ledger, tolerance_percent: int = 3
) -> DataFrame:
    """Match customer and supplier payments without a usable reference to their likely bills.

    A reference is usable if exactly one of the company's bills has it. The other payments are
    matched against their partner's earlier open bills, most reliable ``basis`` first:

    - ``same_amount``: the latest bill that is still open for exactly this amount;
    - ``several_bills``: bills that sum to the payment, either the oldest or any close together;
    - ``small_difference``: a bill within the tolerance, e.g. after a discount or a bank fee;
    - ``part_payment`` or ``on_account``: the latest bills, until the payment is fully allocated;
    - ``unmatched``: no open bill remains, so the bill columns are null.

    Applied amounts never exceed a bill's open amount or a payment's amount.
    """
    items = materialize(_open_items(ledger))
    proposals = []
    # Length of proposals when FIFO (oldest bills first) matching last ran out of matches.
    last_fifo_offset = None
    match_with_tolerance = partial(_match_within_tolerance, percent=tolerance_percent)
    # Rerun FIFO matching: once other bills are removed, the oldest remaining may sum to a payment.
    iterative_matchers = (
        _match_oldest_bills,
        _match_bill_combinations,
        _match_oldest_bills,
        match_with_tolerance,
        _match_oldest_bills,
    )
    for matcher in (
        _match_same_amount,
        *iterative_matchers,
        _allocate_remaining_payments,
    ):
        candidates = items
        if matcher is _match_oldest_bills and last_fifo_offset is not None:
            if not proposals[last_fifo_offset:]:
                continue
            candidates = _filter_by_partners(
                items, union_all(proposals[last_fifo_offset:])
            )
        while not (matched := materialize(matcher(candidates))).isEmpty():
            proposals.append(matched)
            matched_keys = matched.select(inline(array("bill", "payment"))).select(
                *LINE_KEY
            )
            items = materialize(items.join(matched_keys, LINE_KEY, "left_anti"))
            # These two finish in one pass. The others iterate, as one match can enable another.
            if matcher in (_match_same_amount, _allocate_remaining_payments):
                break
            candidates = _filter_by_partners(items, matched)
        if matcher is _match_oldest_bills:
            last_fifo_offset = len(proposals)
    unmatched = items.filter("is_payment").select(
        *_PARTNER_KEY, _item_struct().alias("payment"), lit("unmatched").alias("basis")
    )
    return union_all([*proposals, unmatched]).select(
        col("payment.document_number").alias("payment_document"),
        col("payment.line_item").alias("payment_line"),
        col("bill.document_number").alias("bill_document"),
        col("bill.line_item").alias("bill_line"),
        "company_code_key",
        "gl_account_key",
        col("payment.amount").alias("payment_amount"),
        col("bill.amount").alias("open_amount"),
        "applied",
        datediff("payment.posting_date", "bill.posting_date").alias("days"),
        "basis",
    )


def _open_items(ledger: Ledger) -> DataFrame:
    """Return open bills net of referenced payments, and payments without a usable reference."""
    is_bill = has_fs_line_item(RECEIVABLES) == is_debit()
    lines = (
        ledger.postings.filter(is_debit_or_credit() & is_positive())
        .dropna(subset=["company_code_key", "posting_date"])
        .join(
            ledger.accounts.filter(has_fs_line_item(RECEIVABLES, PAYABLES)),
            "gl_account_key",
        )
        .transform(
            distinct_lines,
            *_PARTNER_KEY,
            "fs_line_item",
            "posting_date",
            is_bill.alias("is_bill"),
            col("amount_local").alias("amount"),
            match_reference().alias("reference"),
        )
        .withColumn("is_payment", ~col("is_bill"))
    )
    reference_key = ["company_code_key", "fs_line_item", "reference"]
    usable_references = (
        lines.groupBy(*reference_key)
        .agg(
            count_if("is_bill").alias("bills"),
            sum_amount("amount", where=col("is_payment")).alias("paid"),
        )
        .filter((col("bills") == 1) & col("reference").isNotNull())
    )
    # A payment with a usable reference is included in "paid", so it is filtered out too.
    open_amount = col("amount") - zero_if_null("paid")
    return (
        join_back(lines, usable_references, reference_key, "left")
        .filter(open_amount > 0)
        .select(
            *_PARTNER_KEY,
            *_CHRONOLOGICAL_ORDER,
            "is_bill",
            open_amount.cast(AMOUNT_TYPE).alias("amount"),
        )
    )


def _item_struct() -> Column:
    return struct(*_CHRONOLOGICAL_ORDER, "amount")


def _to_full_settlements(pairs: DataFrame, basis: str) -> DataFrame:
    applied = least("payment.amount", "bill.amount").alias("applied")
    return pairs.select(
        *_PARTNER_KEY, "bill", "payment", applied, lit(basis).alias("basis")
    )


def _pair_payments_with_bills(
    items: DataFrame, match_column: str, bill: Column
) -> DataFrame:
    return match_payments_to_bills(
        items, [*_PARTNER_KEY, match_column], _CHRONOLOGICAL_ORDER, bill
    ).withColumn("payment", _item_struct())


def _filter_by_partners(items: DataFrame, partners: DataFrame) -> DataFrame:
    return join_back(
        items, partners.select(*_PARTNER_KEY).distinct(), _PARTNER_KEY, "left_semi"
    )


def _filter_partners_with_payments(items: DataFrame) -> DataFrame:
    return _filter_by_partners(items, items.filter("is_payment"))


def _match_same_amount(items: DataFrame) -> DataFrame:
    return _to_full_settlements(
        _pair_payments_with_bills(items, "amount", _item_struct()), "same_amount"
    )


def _match_oldest_bills(items: DataFrame) -> DataFrame:
    """Match successive payments that exactly clear any number of the oldest open bills (FIFO)."""
    running_totals = with_window_measures(
        _filter_partners_with_payments(items),
        _PARTNER_KEY,
        _CHRONOLOGICAL_ORDER,
        owed=running_sum(when(col("is_bill"), col("amount"))),
        paid=running_sum(when(col("is_payment"), col("amount"))),
    )
    bills = running_totals.filter("is_bill").select(
        *_PARTNER_KEY, "owed", _item_struct().alias("bill")
    )
    payments = running_totals.filter("is_payment").select(
        *_PARTNER_KEY, "owed", "paid", _item_struct().alias("payment")
    )
    clearing_payments = materialize(_match_running_totals(payments, bills))
    pairs = join_back(
        _filter_by_partners(bills, clearing_payments),
        clearing_payments,
        [*_PARTNER_KEY, "owed"],
        "left",
    )
    if clearing_payments.isEmpty():
        return _to_full_settlements(pairs.limit(0), "several_bills")
    pairs = with_window_measures(
        pairs,
        _PARTNER_KEY,
        ["owed"],
        paid_by=next_non_null("payment", includes_own=True),
    )
    pairs = pairs.withColumn("payment", col("paid_by")).dropna(subset="payment")
    return _to_full_settlements(pairs, "several_bills")


def _match_running_totals(payments: DataFrame, bills: DataFrame) -> DataFrame:
    """Return each partner's earliest ``payment`` equal to a sum of its oldest bills, and subsequent
    payments while they keep matching. ``owed`` is the running bill total each one clears up to.
    """
    bill_totals = bills.select(
        *_PARTNER_KEY, col("owed").alias("end"), lit(True).alias("ends_bill")
    )
    payment = col("payment")
    amount = col("payment.amount")
    owed = col("owed")

    def join_bill_totals(df: DataFrame, target_total: Column) -> DataFrame:
        joined = join_back(
            df.withColumn("end", target_total),
            bill_totals,
            [*_PARTNER_KEY, "end"],
            "left",
        )
        return joined.withColumn(
            "fits", col("ends_bill").isNotNull() & (col("end") <= owed)
        )

    first_matches = first_per_key(
        join_bill_totals(payments, amount).filter("fits"), _PARTNER_KEY, "payment"
    ).select(
        *_PARTNER_KEY,
        payment.alias("first"),
        difference("paid", amount).alias("passed_over"),
    )
    with_first_match = join_back(payments, first_matches, _PARTNER_KEY)
    flagged_payments = materialize(
        join_bill_totals(with_first_match, difference("paid", "passed_over"))
    )
    first_match = col("first")
    # A skipped payment has priority on any bills before it that are still open.
    has_priority = (payment < first_match) & (owed > first_match.amount)
    cutoff = when(has_priority, first_match).when(
        (payment > first_match) & ~col("fits"), payment
    )
    cutoffs = flagged_payments.groupBy(*_PARTNER_KEY).agg(F.min(cutoff).alias("stop"))
    is_subsequent_match = (payment > first_match) & (
        col("stop").isNull() | (payment < col("stop"))
    )
    return (
        join_back(flagged_payments, cutoffs, _PARTNER_KEY)
        .filter((payment == first_match) | is_subsequent_match)
        .select(*_PARTNER_KEY, "payment", col("end").alias("owed"))
    )


def _match_bill_combinations(items: DataFrame) -> DataFrame:
    """Match payments equal to a sum of bills. If two share a bill, the earlier takes priority."""
    payments = items.filter("is_payment")
    amounts = payments.select(*_PARTNER_KEY, "amount").distinct()
    combinations = join_back(
        _build_bill_combinations(items), amounts, amounts.columns, "left_semi"
    )
    candidates = _pair_payments_with_bills(
        union_all([combinations, payments]), "amount", col("bills")
    ).select(*_PARTNER_KEY, "payment", explode("bill").alias("bill"))
    earliest_payments = candidates.groupBy("bill").agg(
        F.min("payment").alias("payment")
    )
    conflicts = candidates.join(earliest_payments, ["bill", "payment"], "left_anti")
    return _to_full_settlements(
        candidates.join(conflicts, "payment", "left_anti"), "several_bills"
    )


def _build_bill_combinations(items: DataFrame) -> DataFrame:
    """Return each combination of nearby ``bills`` as one synthetic bill, dated by the latest."""
    bills = _filter_partners_with_payments(items).filter("is_bill")
    row_num = col("place")
    windows = (
        with_window_measures(
            bills, _PARTNER_KEY, _CHRONOLOGICAL_ORDER, place=row_number()
        )
        .withColumn(
            "window", explode(sequence(row_num, row_num + _NEIGHBOUR_WINDOW_SIZE - 1))
        )
        .groupBy(*_PARTNER_KEY, "window")
        .agg(
            sort_array(collect_list(_item_struct()), asc=False).alias("bills"),
            F.max(row_num).alias("place"),
        )
        .filter((row_num == col("window")) & (size("bills") > 1))
    )
    # Each bit selects one bill. Odd bitmasks always include the window's latest bill.
    bitmasks = sequence(lit(3), (2 ** size("bills") - 1).cast("int"), lit(2))
    selected_bills = F.filter("bills", lambda _, index: bit_get("choice", index) == 1)
    total_amount = aggregate(
        "bills.amount",
        lit(0).cast(AMOUNT_TYPE),
        lambda acc, x: (acc + x).try_cast(AMOUNT_TYPE),
    )
    return (
        windows.withColumn("choice", explode(bitmasks))
        .select(
            *_PARTNER_KEY, selected_bills.alias("bills"), col("bills")[0].alias("last")
        )
        .select(*_PARTNER_KEY, "bills", "last.*")
        .withColumns({"amount": total_amount, "is_bill": lit(True)})
    )


def _match_within_tolerance(items: DataFrame, percent: int) -> DataFrame:
    """Match each payment to the candidate bill closest in amount, within the tolerance.

    Candidates are earlier bills drawn from the log-scale amount buckets around the payment.
    """
    bucket_width = -math.log(1 - percent / 100) / _BUCKETS_PER_TOLERANCE
    bucket = floor(try_divide(log("amount"), lit(bucket_width)))
    search_radius = when(col("is_payment"), _BUCKETS_PER_TOLERANCE).otherwise(0)
    bucketed_items = _filter_partners_with_payments(items).withColumn(
        "size_class", explode(sequence(bucket - search_radius, bucket + search_radius))
    )
    amount_diff = F.abs(col("bill.amount") - col("amount"))
    candidates = _pair_payments_with_bills(
        bucketed_items, "size_class", _item_struct()
    ).filter(amount_diff * 100 <= col("bill.amount") * percent)
    return _to_full_settlements(
        first_per_key(candidates, LINE_KEY, amount_diff, "bill"), "small_difference"
    )


def _allocate_remaining_payments(items: DataFrame) -> DataFrame:
    exceeds_bill = col("applied") < col("payment.amount")
    return clear_latest_first(
        _filter_partners_with_payments(items), _PARTNER_KEY, _CHRONOLOGICAL_ORDER
    ).withColumn("basis", when(exceeds_bill, "on_account").otherwise("part_payment"))
