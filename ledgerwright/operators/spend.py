"""Spend analysis by cost center, department, account and keyword."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, explode, struct, when, year

from ledgerwright.distributed.hot_keys import apply_per_key
from ledgerwright.distributed.joins import first_per_key, join_as_of_day
from ledgerwright.distributed.ordered import (
    with_window_measures,
    row_number,
    running_sum,
)
from ledgerwright.functions.lines import (
    document_count,
    is_debit_or_credit,
    is_credit,
    is_debit,
    is_positive,
    line_count,
)
from ledgerwright.functions.money import sum_amount
from ledgerwright.functions.text import words
from ledgerwright.ledger import Ledger
from ledgerwright.operators.cleaning import distinct_lines, union_all
from ledgerwright.operators.master_data import is_update
from ledgerwright.operators.reports import expense_lines
from ledgerwright.sources.scratch import materialize
from ledgerwright.tables import LINE_KEY

# ABC thresholds: a cost center is in class A or B if the centers ranked above it account for less
# than this percentage of total spend.
_CLASS_A_PERCENT = 80
_CLASS_B_PERCENT = 95


def top_postings_per_cost_center(ledger: Ledger, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` largest debits per cost center and fiscal year."""
    detail_cols = ["amount_local", "document_header_text"]
    debits = ledger.postings_in_calendar.filter(is_debit()).dropna(
        subset="amount_local"
    )
    rank_window = Window.partitionBy("cost_center_key", "fiscal_year").orderBy(
        desc("amount_local"), *LINE_KEY
    )
    return (
        distinct_lines(debits, "cost_center_key", "fiscal_year", *detail_cols)
        .withColumn("place", F.row_number().over(rank_window))
        # Spark applies this limit per task before the shuffle, which mitigates cost center skew.
        .filter(col("place") <= top_n)
        .join(ledger.cost_centers, "cost_center_key")
        .select("cost_center", "fiscal_year", "place", *LINE_KEY, *detail_cols)
    )


def spend_concentration(ledger: Ledger) -> DataFrame:
    """Rank cost centers by total debits and assign ABC classes by cumulative share."""
    spend = materialize(
        ledger.postings.filter(is_debit())
        .groupBy("cost_center_key")
        .agg(sum_amount().alias("total_spend"))
        .filter(col("total_spend") > 0)
        .join(ledger.cost_centers, "cost_center_key")
        .select("cost_center", "total_spend")
    )
    ranked = with_window_measures(
        spend,
        [],
        [desc("total_spend"), "cost_center"],
        place=row_number(),
        cumulative=running_sum("total_spend"),
    ).withColumn("overall", spend.agg(sum_amount("total_spend")).scalar())
    cumulative = col("cumulative")
    grand_total = col("overall")
    prev_cumulative = cumulative - col("total_spend")
    return ranked.select(
        "cost_center",
        "total_spend",
        "place",
        (cumulative.cast("double") / grand_total.cast("double")).alias(
            "cumulative_share"
        ),
        when(prev_cumulative * 100 < grand_total * _CLASS_A_PERCENT, "A")
        .when(prev_cumulative * 100 < grand_total * _CLASS_B_PERCENT, "B")
        .otherwise("C")
        .alias("spend_class"),
    )


def department_spend_as_of(ledger: Ledger) -> DataFrame:
    """Sum yearly debits by each cost center's department as of the posting date.

    ``moved_spend`` is the amount that the dimension table, without its change history, would
    attribute to a different department.
    """
    cost_centers = ledger.cost_centers.select(
        "cost_center_key", "cost_center", col("department").alias("original")
    )
    updates = ledger.cost_center_changes.filter(is_update()).withColumn(
        "posting_date", col("changed_at").cast("date")
    )
    latest_daily_updates = first_per_key(
        updates, ["cost_center", "posting_date"], desc("changed_at"), desc("change_id")
    )
    is_reassigned = ~col("department").eqNullSafe(col("original"))
    assignments = union_all(
        [
            cost_centers.withColumn("department", col("original")),
            cost_centers.join(latest_daily_updates, "cost_center"),
        ]
    ).select(
        "cost_center_key",
        "posting_date",
        struct("department", is_reassigned.alias("has_moved")).alias("assignment"),
    )
    debits = ledger.postings.filter(is_debit()).dropna(subset="posting_date")
    return (
        join_as_of_day(debits, assignments, "cost_center_key", "posting_date")
        .dropna(subset="assignment")
        .select("*", "assignment.*")
        .groupBy(year("posting_date").alias("posting_year"), "department")
        .agg(
            sum_amount().alias("total_spend"),
            document_count().alias("documents"),
            sum_amount(where=col("has_moved")).alias("moved_spend"),
        )
    )


def spend_by_keyword(ledger: Ledger) -> DataFrame:
    """Aggregate expense debits by each word in the document header text."""
    return (
        distinct_lines(expense_lines(ledger), "amount_local", "document_header_text")
        .withColumn("words", words(col("document_header_text")))
        .withColumn("word", explode("words"))
        .groupBy("word")
        .agg(
            line_count().alias("lines"),
            document_count().alias("documents"),
            sum_amount().alias("amount"),
        )
    )


def account_flow_matrix(ledger: Ledger) -> DataFrame:
    """Compute the total flow from each credited account to each debited account.

    Within a document, each debit is allocated pro rata across the credits. Lines are pre-aggregated
    by account, so the work per document is bounded by the size of the chart of accounts, regardless
    of line count.
    """
    lines = ledger.postings.filter(is_debit_or_credit() & is_positive())
    return (
        apply_per_key(
            lines, "document_number", partial(_document_flows, accounts=ledger.accounts)
        )
        .groupBy("credit_account", "debit_account")
        .agg(F.sum("flow").alias("amount"), line_count().alias("documents"))
    )


def _document_flows(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    account_totals = (
        distinct_lines(lines, "debit_credit", "gl_account_key", "amount_local")
        .groupBy("document_number", "debit_credit", "gl_account_key")
        .agg(F.sum(col("amount_local").cast("double")).alias("amount"))
        .join(accounts, "gl_account_key")
    )
    # Attach credits to debits with a window; a self-join would scan and aggregate the lines twice.
    document_window = Window.partitionBy("document_number")
    credit = when(is_credit(), struct("gl_account", "amount"))
    debits = account_totals.withColumns(
        {
            "credits": collect_list(credit).over(document_window),
            "credit_total": F.sum(credit["amount"]).over(document_window),
        }
    ).filter(is_debit())
    share = col("credit.amount") / col("credit_total")
    return debits.withColumn("credit", explode("credits")).select(
        col("credit.gl_account").alias("credit_account"),
        col("gl_account").alias("debit_account"),
        (col("amount") * share).alias("flow"),
    )
