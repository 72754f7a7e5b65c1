"""Period-end and year-end closing operations."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    least,
    lit,
    sequence,
    when,
)

from ledgerwright.functions.conditions import holds
from ledgerwright.functions.lines import (
    CREDIT,
    DEBIT,
    EQUITY,
    FIXED_ASSETS,
    is_debit_or_credit,
    is_debit,
    is_positive,
    line_count,
    has_account_type,
    has_fs_line_item,
    signed_amount,
)
from ledgerwright.functions.money import TOTAL_TYPE, cents, sum_amount, integer_divide
from ledgerwright.ledger import Ledger
from ledgerwright.operators.cleaning import distinct_lines
from ledgerwright.operators.reports import profit_and_loss_lines

_CENT = Decimal("0.01")


def _company_pnl_lines(ledger: Ledger) -> DataFrame:
    lines = profit_and_loss_lines(ledger).filter(is_debit_or_credit())
    return lines.join(ledger.companies, "company_code_key")


def year_end_closing_entries(ledger: Ledger) -> DataFrame:
    """Build the balanced entries that transfer each company's annual net income to equity.

    Every revenue and expense account is zeroed out against the equity account with the
    lowest code.
    """
    company_year_key = ["company_code", "fiscal_year"]
    reversals = (
        _company_pnl_lines(ledger)
        .groupBy(*company_year_key, "gl_account")
        .agg(sum_amount(-signed_amount()).alias("entry"))
    )
    equity_account = (
        ledger.accounts.filter(has_account_type(EQUITY))
        .agg(F.min("gl_account"))
        .scalar()
    )
    equity_entries = (
        reversals.groupBy(*company_year_key)
        .agg(sum_amount(-col("entry")).alias("entry"))
        .withColumn("gl_account", equity_account)
    )
    entry = col("entry")
    return (
        reversals.unionByName(equity_entries)
        .filter(entry != 0)
        .select(
            *company_year_key,
            "gl_account",
            when(entry > 0, DEBIT).otherwise(CREDIT).alias("debit_credit"),
            F.abs(entry).alias("amount"),
        )
    )


def late_posting_restatement(ledger: Ledger, days_to_close: int = 5) -> DataFrame:
    """Return each company's monthly net income at close and the effect of late postings.

    A period stays open for the first ``days_to_close`` days of the following month.
    """
    [period_end] = ledger.calendar.describe("period_end_date")
    entered_after_close = holds(
        col("entered_at").cast("date") > period_end + days_to_close
    )
    is_late = col("is_late")
    net_amount = -signed_amount()
    return (
        _company_pnl_lines(ledger)
        .withColumn("is_late", entered_after_close)
        .groupBy("company_code", "fiscal_period_key")
        .agg(
            sum_amount(net_amount, where=~is_late).alias("net_at_close"),
            sum_amount(net_amount, where=is_late).alias("late_net"),
            sum_amount(net_amount).alias("final_net"),
            count_distinct(when(is_late, col("document_number"))).alias(
                "late_documents"
            ),
        )
    )


def depreciation_run(ledger: Ledger, life: int = 36) -> DataFrame:
    """Compute straight-line depreciation of fixed-asset purchases per cost center and period.

    Each asset is depreciated over ``life`` periods, starting the period after purchase. Accumulated
    depreciation is rounded to cents each period, so the charges sum exactly to the cost.
    """
    charges = _compute_depreciation(
        _fixed_asset_purchases(ledger), ["cost_center_key"], ledger, life
    )
    center_codes = ledger.cost_centers.select("cost_center_key", "cost_center")
    return center_codes.join(charges, "cost_center_key").drop("cost_center_key")


def depreciation_by_account(ledger: Ledger, life: int = 36) -> DataFrame:
    """Depreciate the assets of ``depreciation_run`` per known company, asset account and period."""
    purchases = (
        _fixed_asset_purchases(ledger, "company_code_key", "gl_account")
        .join(ledger.cost_centers, "cost_center_key", "left_semi")
        .join(ledger.companies, "company_code_key")
    )
    return _compute_depreciation(
        purchases, ["company_code", "gl_account"], ledger, life
    )


def _fixed_asset_purchases(ledger: Ledger, *columns: str) -> DataFrame:
    return (
        ledger.postings_in_calendar.filter(is_debit() & is_positive())
        .filter(col("fiscal_period_key") < ledger.calendar.last_period)
        .join(ledger.accounts.filter(has_fs_line_item(FIXED_ASSETS)), "gl_account_key")
        .transform(
            distinct_lines,
            "cost_center_key",
            "fiscal_period_key",
            "amount_local",
            *columns,
        )
    )


def _compute_depreciation(
    purchases: DataFrame, group_cols: list[str], ledger: Ledger, life: int
) -> DataFrame:
    """Return the asset count, depreciation ``charge`` and ``book_value`` per group and period.

    Rounding only affects the remainder of the cost in cents modulo ``life``. Purchases with the
    same remainder are therefore pre-aggregated before being exploded into periods, which bounds
    the row count even for heavily skewed groups.
    """
    asset_count = col("assets")
    cost = col("cost")
    remainder_cents = col("odd_cents")
    cohorts = (
        purchases.groupBy(
            *group_cols,
            col("fiscal_period_key").alias("bought"),
            (cents("amount_local") % life).alias("odd_cents"),
        )
        .agg(line_count().alias("assets"), sum_amount().alias("cost"))
        .withColumn(
            "even_charge",
            ((cost - asset_count * remainder_cents * _CENT) / life).cast(TOTAL_TYPE),
        )
    )

    def accumulated_depreciation(periods: Column) -> Column:
        rounded_cents = integer_divide(2 * remainder_cents * periods + life, 2 * life)
        return col("even_charge") * periods + asset_count * rounded_cents * _CENT

    age = col("age")
    num_periods = least(ledger.calendar.last_period - col("bought"), lit(life))
    return (
        # Repartition before the explode to avoid shuffling the much larger schedules.
        cohorts.repartition(*group_cols)
        .withColumn("age", explode(sequence(lit(1), num_periods.cast("int"))))
        .groupBy(*group_cols, (col("bought") + age).alias("fiscal_period_key"))
        .agg(
            F.sum(asset_count).alias("assets"),
            sum_amount(
                accumulated_depreciation(age) - accumulated_depreciation(age - 1)
            ).alias("charge"),
            sum_amount(cost - accumulated_depreciation(age)).alias("book_value"),
        )
    )
