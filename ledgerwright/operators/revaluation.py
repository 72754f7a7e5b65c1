"""Revaluation of open foreign-currency items at each period's closing rate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lead, sequence, struct, when

from ledgerwright.distributed.joins import first_per_key, join_back
from ledgerwright.functions.lines import line_count, signed_amount
from ledgerwright.functions.money import (
    HOME_CURRENCY,
    TOTAL_TYPE,
    difference,
    sum_amount,
)
from ledgerwright.functions.text import match_reference
from ledgerwright.ledger import Ledger
from ledgerwright.operators.cleaning import distinct_lines
from ledgerwright.operators.statements import booked_lines
from ledgerwright.tables import CLOSING_RATES, LINE_KEY, SUBLEDGER_LINES

_POSITION_KEY = ["company_code", "gl_account", "currency"]
_ITEM_KEY = [*_POSITION_KEY, "partner_key", "reference", "lone_line"]
# Limit the precision so that multiplying by a rate does not lose decimal scale.
_BALANCE_TYPE = "decimal(25,2)"


def fx_revaluation(ledger: Ledger) -> DataFrame:
    """Compute the unrealised ``gain`` on open items per company, account, currency and period.

    An item is a group of lines with the same partner and reference, or a single line without a
    reference. It is open while its original-currency balance is nonzero. Each item is revalued and
    rounded to the cent before aggregation. Without a closing rate, ``revalued`` and ``gain`` are
    null.
    """
    amount_eur = F.round(col("original").cast(_BALANCE_TYPE) * col("closing_rate"), 2)
    return (
        _open_items(ledger)
        .transform(
            join_back, closing_rates(ledger), ["currency", "fiscal_period_key"], "left"
        )
        .groupBy(*_POSITION_KEY, "fiscal_period_key")
        .agg(
            line_count().alias("items"),
            sum_amount("original").alias("open_original"),
            sum_amount("local").alias("book_value"),
            F.max("closing_rate").alias("closing_rate"),
            F.sum(amount_eur).cast(TOTAL_TYPE).alias("revalued"),
        )
        .withColumn("gain", difference("revalued", "book_value"))
    )


def closing_rates(ledger: Ledger) -> DataFrame:
    """Return the latest positive rate per currency as of each period end, including corrections."""
    calendar = ledger.calendar
    period = when(col("rate_date") < calendar.first_day, 1).otherwise(
        calendar.period_of("rate_date")
    )
    quotes = (
        ledger.read(CLOSING_RATES)
        .filter((col("rate") > 0) & (col("rate_date") <= calendar.last_day))
        .withColumn("fiscal_period_key", period)
    )
    key_cols = ["currency", "fiscal_period_key"]
    latest_quotes = first_per_key(quotes, key_cols, desc("rate_date"), desc("rate_id"))
    return _forward_fill_periods(
        latest_quotes, ["currency"], calendar.last_period
    ).select(*key_cols, col("rate").alias("closing_rate"))


def _open_items(ledger: Ledger) -> DataFrame:
    """Return the ``original`` and ``local`` balances of the items open at each period end."""
    fx_lines = (
        ledger.read(SUBLEDGER_LINES).filter(col("currency") != HOME_CURRENCY).distinct()
    )
    lines = distinct_lines(
        booked_lines(ledger),
        "company_code",
        "gl_account",
        "fiscal_period_key",
        "debit_credit",
        "amount_local",
        match_reference().alias("reference"),
    )
    cumulative_window = Window.partitionBy(*_ITEM_KEY).orderBy("fiscal_period_key")
    return (
        lines.join(fx_lines, LINE_KEY)
        .withColumn("lone_line", when(col("reference").isNull(), struct(*LINE_KEY)))
        .groupBy(*_ITEM_KEY, "fiscal_period_key")
        .agg(
            sum_amount(signed_amount("amount_original")).alias("original"),
            sum_amount(signed_amount()).alias("local"),
        )
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in ("original", "local")
            }
        )
        .transform(_forward_fill_periods, _ITEM_KEY, ledger.calendar.last_period)
        .filter(col("original") != 0)
    )


def _forward_fill_periods(
    rows: DataFrame, group: Sequence[str], last_period: int
) -> DataFrame:
    """Forward-fill each group through ``last_period``; the calendar bounds the window size."""
    next_period = lead("fiscal_period_key", default=last_period + 1).over(
        Window.partitionBy(*group).orderBy("fiscal_period_key")
    )
    periods = explode(sequence("fiscal_period_key", "until"))
    return rows.withColumn("until", next_period - 1).withColumn(
        "fiscal_period_key", periods
    )
