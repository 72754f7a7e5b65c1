"""Budget versus actual reporting for cost centers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from ledgerwright.distributed.joins import first_per_key
from ledgerwright.functions.lines import EXPENSE, is_debit, has_account_type
from ledgerwright.functions.money import TOTAL_TYPE, difference, sum_amount
from ledgerwright.ledger import Ledger
from ledgerwright.operators.cleaning import union_all
from ledgerwright.tables import BUDGETS

_BUDGET_KEY = ["cost_center_key", "gl_account_key", "fiscal_period_key"]


def get_effective_budgets(budgets: DataFrame) -> DataFrame:
    """Return the latest approved, non-null budget per cost center, account and period.

    The highest ``version`` is selected, with ties broken by the highest ``budget_id``.
    """
    approved = budgets.filter((col("status") == "approved") & col("amount").isNotNull())
    return first_per_key(approved, _BUDGET_KEY, desc("version"), desc("budget_id"))


def budget_variance(ledger: Ledger) -> DataFrame:
    """Compare expense debits with budget per cost center and period, with year-to-date variance.

    ``unbudgeted`` is the amount spent on accounts with no budget in that period. Credits are not
    netted off, and ``variance_share`` is null unless the budget is positive.
    """
    actuals = ledger.postings.filter(is_debit()).select(*_BUDGET_KEY, "amount_local")
    budgets = get_effective_budgets(ledger.read(BUDGETS)).select(*_BUDGET_KEY, "amount")
    variance = difference("actual", "budget")
    budget = col("budget")
    ytd_window = Window.partitionBy("cost_center", "fiscal_year").orderBy(
        "fiscal_period_key"
    )
    return (
        union_all([actuals, budgets])
        .filter(ledger.calendar.has_period())
        .join(
            ledger.accounts.filter(has_account_type(EXPENSE)),
            "gl_account_key",
            "left_semi",
        )
        .groupBy(*_BUDGET_KEY)
        .agg(sum_amount().alias("spent"), F.max("amount").alias("planned"))
        .groupBy("cost_center_key", "fiscal_period_key")
        .agg(
            sum_amount("spent").alias("actual"),
            sum_amount("planned").alias("budget"),
            sum_amount("spent", where=col("planned").isNull()).alias("unbudgeted"),
        )
        .join(ledger.cost_centers, "cost_center_key")
        .select("*", *ledger.calendar.describe("fiscal_year"))
        .select(
            "cost_center",
            "fiscal_period_key",
            "actual",
            "budget",
            "unbudgeted",
            variance.alias("variance"),
            when(budget > 0, variance.cast("double") / budget).alias("variance_share"),
            F.sum(variance).over(ytd_window).cast(TOTAL_TYPE).alias("ytd_variance"),
        )
    )
