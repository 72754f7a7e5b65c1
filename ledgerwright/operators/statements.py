"""Financial statements and account balances.

Most functions aggregate the ledger to a coarse grain, such as company, account and period, before
applying windows across periods, so window partition sizes are bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_set,
    explode,
    inline,
    lag,
    lit,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from ledgerwright.distributed.ordered import with_window_measures, running_sum
from ledgerwright.distributed.series import fill_with_zeros
from ledgerwright.functions.lines import (
    ASSET,
    CASH,
    EQUITY,
    EXPENSE,
    LIABILITY,
    REVENUE,
    credit_total,
    debit_total,
    is_debit_or_credit,
    has_account_type,
    has_fs_line_item,
    signed_amount,
)
from ledgerwright.functions.money import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    difference,
    zero_if_null,
    sum_amount,
)
from ledgerwright.functions.periods import MONTHS
from ledgerwright.ledger import Ledger
from ledgerwright.operators.cleaning import distinct_lines, union_all
from ledgerwright.operators.reports import (
    profit_and_loss_lines,
    revenue_and_expenses,
    revenue_lines,
)
from ledgerwright.tables import LINE_KEY

_ACCOUNT_HIERARCHY = ["account_type", "account_group", "fs_line_item"]
_ROLLING_WINDOW_DAYS = 30


def booked_lines(ledger: Ledger) -> DataFrame:
    """Return debit and credit lines in known periods, joined to their company and account."""
    return (
        ledger.postings_in_calendar.filter(is_debit_or_credit())
        .join(ledger.companies, "company_code_key")
        .join(ledger.accounts, "gl_account_key")
    )


def trial_balance(ledger: Ledger) -> DataFrame:
    """Compute opening balance, movements and closing balance per company, account and period.

    Each account has a row for every period from its first posting to the end of the calendar.
    """
    account_key = ["company_code", "gl_account"]
    movements = (
        booked_lines(ledger)
        .groupBy(*account_key, "fiscal_period_key")
        .agg(debit_total().alias("debits"), credit_total().alias("credits"))
        .transform(
            fill_with_zeros,
            account_key,
            "fiscal_period_key",
            ledger.calendar.last_period,
        )
    )
    net_change = difference("debits", "credits")
    closing = F.sum(net_change).over(
        Window.partitionBy(*account_key).orderBy("fiscal_period_key")
    )
    return movements.select(
        *account_key,
        "fiscal_period_key",
        difference(closing, net_change).alias("opening_balance"),
        "debits",
        "credits",
        closing.cast(TOTAL_TYPE).alias("closing_balance"),
    )


def balance_sheet(ledger: Ledger) -> DataFrame:
    """Compute year-end balances per company and statement line.

    Assets are debits minus credits; all other sections are credits minus debits. Revenue and
    expenses are combined into the Result section so that the balance sheet balances.
    """
    is_pnl = has_account_type(REVENUE, EXPENSE)
    group_cols = ["company_code", "section", "fs_line_item"]
    net_change = when(has_account_type(ASSET), signed_amount()).otherwise(
        -signed_amount()
    )
    yearly_changes = (
        booked_lines(ledger)
        .filter(has_account_type(ASSET, LIABILITY, EQUITY, REVENUE, EXPENSE))
        .withColumns(
            {
                "section": when(is_pnl, "Result").otherwise(col("account_type")),
                "fs_line_item": when(~is_pnl, col("fs_line_item")),
            }
        )
        .groupBy(*group_cols, *ledger.calendar.describe("calendar_year"))
        .agg(sum_amount(net_change).alias("change"))
    )
    year_ends = sequence("calendar_year", lit(ledger.calendar.last_year))
    return (
        yearly_changes.withColumn(
            "fiscal_year", explode(year_ends.cast("array<string>"))
        )
        .groupBy("company_code", "fiscal_year", "section", "fs_line_item")
        .agg(sum_amount("change").alias("balance"))
    )


def income_statement_rollup(ledger: Ledger) -> DataFrame:
    """Compute yearly net income in EUR and USD, with subtotals along the account hierarchy.

    ``depth`` is the number of hierarchy columns a row is grouped by. It distinguishes subtotal rows
    from rows with a null hierarchy value.
    """
    leaf_totals = (
        profit_and_loss_lines(ledger)
        .filter(is_debit_or_credit())
        .groupBy("fiscal_year", *_ACCOUNT_HIERARCHY)
        .agg(
            sum_amount(-signed_amount()).alias("net_local"),
            sum_amount(-signed_amount("amount_usd")).alias("net_usd"),
        )
    )
    depth = len(_ACCOUNT_HIERARCHY) - bit_count(F.grouping_id())
    subtotals = (
        leaf_totals.rollup("fiscal_year", *_ACCOUNT_HIERARCHY)
        .agg(
            depth.alias("depth"),
            sum_amount("net_local").alias("net_local"),
            sum_amount("net_usd").alias("net_usd"),
        )
        .filter(col("depth") >= 0)
    )
    net_amount = col("net_local").cast("double")
    is_revenue_total = (col("depth") == 1) & has_account_type(REVENUE)
    revenue = F.max(when(is_revenue_total, net_amount)).over(
        Window.partitionBy("fiscal_year")
    )
    return subtotals.select(
        "fiscal_year",
        "depth",
        *_ACCOUNT_HIERARCHY,
        "net_local",
        "net_usd",
        try_divide(net_amount, revenue).alias("share_of_revenue"),
    )


def pnl_cube(ledger: Ledger) -> DataFrame:
    """Build a cube of revenue, expenses and exact document counts by country, segment and year.

    ``totalled`` is the grouping ID, a bitmask of the rolled-up dimensions: 4 for country, 2 for
    segment and 1 for year.

    A distinct count in a cube would shuffle every document eight times. Instead, documents are
    shuffled once to collect the set of cells each appears in. Only the few distinct sets are then
    cubed, each weighted by its document count.
    """
    dims = ["country", "segment", "fiscal_year"]
    grouping_id = F.grouping_id().cast("int").alias("totalled")
    lines = (
        ledger.postings_in_calendar.join(ledger.companies, "company_code_key")
        .join(ledger.profit_centers, "profit_center_key")
        .join(ledger.accounts, "gl_account_key")
    )
    sums = [sum_amount(name).alias(name) for name in ("revenue", "expenses")]
    totals = (
        lines.groupBy(*dims)
        .agg(*revenue_and_expenses())
        .cube(*dims)
        .agg(grouping_id, *sums)
    )
    document_counts = (
        lines.groupBy("document_number")
        .agg(sort_array(collect_set(struct(*dims))).alias("cells"))
        .groupBy("cells")
        .count()
        .select("*", inline("cells"))
        .cube("cells", *dims)
        .agg(grouping_id, F.max("count").alias("documents"))
        .dropna(subset="cells")
    )
    return (
        union_all([totals, document_counts])
        .groupBy("totalled", *dims)
        .agg(*sums, F.sum("documents").alias("documents"))
    )


def revenue_year_over_year(ledger: Ledger) -> DataFrame:
    """Compute monthly, YTD and trailing 12-month revenue and YoY growth per profit center."""
    last_period = ledger.calendar.last_period
    period_window = Window.partitionBy("profit_center").orderBy("fiscal_period_key")
    ytd_window = Window.partitionBy("profit_center", "calendar_year").orderBy(
        "fiscal_period_key"
    )
    trailing_window = period_window.rowsBetween(1 - MONTHS, Window.currentRow)
    prior_revenue = col("prior_year_revenue")
    growth = difference("revenue", prior_revenue).cast("double") / prior_revenue.cast(
        "double"
    )
    return (
        revenue_lines(ledger)
        .groupBy("profit_center", "fiscal_period_key")
        .agg(sum_amount().alias("revenue"))
        .transform(
            fill_with_zeros,
            ["profit_center"],
            "fiscal_period_key",
            last_period,
            first=1,
        )
        .select("*", *ledger.calendar.describe("calendar_year"))
        .withColumns(
            {
                "ytd_revenue": F.sum("revenue").over(ytd_window).cast(TOTAL_TYPE),
                "trailing_revenue": F.sum("revenue")
                .over(trailing_window)
                .cast(TOTAL_TYPE),
                "prior_year_revenue": lag("revenue", MONTHS).over(period_window),
            }
        )
        .withColumn("growth", when(prior_revenue > 0, growth))
        .drop("calendar_year")
    )


def account_running_balance(ledger: Ledger) -> DataFrame:
    """Compute the running balance after each line, per company and account."""
    account_key = ["company_code_key", "gl_account_key"]
    lines = distinct_lines(
        ledger.postings.filter(is_debit_or_credit()).dropna(
            subset=[*account_key, "posting_date"]
        ),
        *account_key,
        "posting_date",
        zero_if_null(signed_amount()).cast(AMOUNT_TYPE).alias("signed_amount"),
    )
    statement = with_window_measures(
        lines,
        account_key,
        ["posting_date", *LINE_KEY],
        running_balance=running_sum("signed_amount"),
    )
    return statement.withColumn(
        "running_balance", col("running_balance").cast(TOTAL_TYPE)
    )


def daily_cash_position(ledger: Ledger) -> DataFrame:
    """Compute daily cash flows, balance and rolling 30-day minimum balance per company."""
    calendar = ledger.calendar
    window = Window.partitionBy("company_code").orderBy("cash_date")
    rolling_window = window.rowsBetween(1 - _ROLLING_WINDOW_DAYS, Window.currentRow)
    return (
        ledger.postings.filter(is_debit_or_credit() & calendar.has_day("posting_date"))
        .join(ledger.accounts.filter(has_fs_line_item(CASH)), "gl_account_key")
        .join(ledger.companies, "company_code_key")
        .groupBy("company_code", col("posting_date").alias("cash_date"))
        .agg(debit_total().alias("inflow"), credit_total().alias("outflow"))
        .transform(fill_with_zeros, ["company_code"], "cash_date", calendar.last_day)
        .withColumn(
            "balance",
            F.sum(difference("inflow", "outflow")).over(window).cast(TOTAL_TYPE),
        )
        .withColumn("low_30_days", F.min("balance").over(rolling_window))
    )
