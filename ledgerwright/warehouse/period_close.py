"""Month-end close: post depreciation and FX revaluation to a table separate from the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    struct,
    when,
)

from ledgerwright.functions.lines import CREDIT, DEBIT, signed_amount
from ledgerwright.functions.money import TOTAL_TYPE, sum_amount
from ledgerwright.ledger import Ledger
from ledgerwright.operators.cleaning import distinct_lines, union_all
from ledgerwright.operators.closing import depreciation_by_account
from ledgerwright.operators.revaluation import fx_revaluation
from ledgerwright.operators.statements import booked_lines
from ledgerwright.sources.store import Snapshot, Store
from ledgerwright.tables import Table
from ledgerwright.warehouse.verification import require_none

DEPRECIATION_ACCOUNT = "650000"
EXCHANGE_RESULT_ACCOUNT = "720000"

# Each entry belongs to one period's close. Reversals are posted in the following period.
CLOSING_ENTRIES = Table(
    "closing_entries",
    {
        "document_number": "string",
        "line_item": "int",
        "adjustment": "string",
        "company_code": "string",
        "gl_account": "string",
        "fiscal_period_key": "bigint",
        "debit_credit": "string",
        "amount_local": TOTAL_TYPE,
        "closed_period": "bigint",
    },
    partition_by="closed_period",
)
_BALANCE_KEY = ["company_code", "gl_account", "fiscal_period_key"]


def close_periods(ledger: Ledger, store: Store, last_period: int) -> Snapshot:
    """Post adjusting entries for periods 1 to ``last_period``, overwriting any previous close.

    They are published only if the written entries balance per company, period and adjustment type.
    """
    if not 1 <= last_period <= ledger.calendar.last_period:
        raise ValueError(f"the calendar has no period {last_period}")
    entries = _adjusting_entries(ledger).filter(col("closed_period") <= last_period)
    with store.new_version() as draft:
        written = draft.replace_partitions(
            CLOSING_ENTRIES, entries, range(1, last_period + 1)
        )
        variances = written.groupBy(
            "company_code", "fiscal_period_key", "adjustment"
        ).agg(sum_amount(signed_amount()).alias("variance"))
        require_none(
            variances.filter(col("variance") != 0), "closing entries must balance"
        )
    return draft


def adjusted_balances(
    ledger: Ledger, entries: DataFrame, last_period: int
) -> DataFrame:
    """Return posted amounts, adjustments and the closing balance per account and closed period."""
    lines = distinct_lines(
        booked_lines(ledger), *_BALANCE_KEY, "debit_credit", "amount_local"
    )
    kinds = ["posted", "depreciation", "revaluation"]
    posted, depreciation, revaluation = map(col, kinds)
    running_window = Window.partitionBy("company_code", "gl_account").orderBy(
        "fiscal_period_key"
    )
    balance = F.sum(posted + depreciation + revaluation).over(running_window)
    return (
        union_all([lines.withColumn("adjustment", lit("posted")), entries])
        .filter(col("fiscal_period_key") <= last_period)
        .groupBy(*_BALANCE_KEY)
        .agg(
            *[
                sum_amount(signed_amount(), col("adjustment") == kind).alias(kind)
                for kind in kinds
            ]
        )
        .filter((posted != 0) | (depreciation != 0) | (revaluation != 0))
        .withColumn("closing_balance", balance.cast(TOTAL_TYPE))
    )


def _adjusting_entries(ledger: Ledger) -> DataFrame:
    gain = col("gain")
    depreciation = depreciation_by_account(ledger).select(
        inline(_build_entry_lines("depreciation", -col("charge"), DEPRECIATION_ACCOUNT))
    )
    gain_lines = _build_entry_lines("revaluation", gain, EXCHANGE_RESULT_ACCOUNT)
    reversal_lines = _build_entry_lines(
        "revaluation", -gain, EXCHANGE_RESULT_ACCOUNT, periods_later=1
    )
    revaluation = fx_revaluation(ledger).select(
        inline(concat(gain_lines, reversal_lines))
    )
    return depreciation.unionByName(revaluation).filter(col("amount_local") != 0)


def _build_entry_lines(
    adjustment: str, amount: Column, offset_account: str, periods_later: int = 0
) -> Column:
    """Build the debit and credit lines that adjust ``gl_account`` against ``offset_account``."""
    account = col("gl_account")
    offset = lit(offset_account)
    closed_period = col("fiscal_period_key")
    document_number = concat_ws("/", lit(adjustment), *_BALANCE_KEY, lit(periods_later))
    return array(
        *[
            struct(
                document_number.alias("document_number"),
                lit(line_item).alias("line_item"),
                lit(adjustment).alias("adjustment"),
                "company_code",
                when(is_adjusted_account, account)
                .otherwise(offset)
                .alias("gl_account"),
                (closed_period + periods_later).alias("fiscal_period_key"),
                lit(side).alias("debit_credit"),
                F.abs(amount).alias("amount_local"),
                closed_period.alias("closed_period"),
            )
            for line_item, side, is_adjusted_account in [
                (1, DEBIT, amount > 0),
                (2, CREDIT, amount < 0),
            ]
        ]
    )
