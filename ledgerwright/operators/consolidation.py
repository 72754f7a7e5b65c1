"""Group consolidation: combine all companies and eliminate matched intercompany transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, explode, lag, lit, sequence

from ledgerwright.distributed.joins import join_back
from ledgerwright.functions.lines import (
    GROUP_PAYABLES,
    GROUP_RECEIVABLES,
    has_fs_line_item,
    signed_amount,
)
from ledgerwright.functions.money import difference, zero_if_null, sum_amount
from ledgerwright.functions.text import match_reference
from ledgerwright.ledger import Ledger
from ledgerwright.operators.cleaning import distinct_lines, union_all
from ledgerwright.operators.statements import booked_lines

_STATEMENT_LINE = ["account_type", "fs_line_item"]


def group_consolidation(ledger: Ledger) -> DataFrame:
    """Return cumulative debits minus credits per statement line item, as of each year end.

    A reference is matched if its intercompany lines up to that year include both receivables and
    payables, span at least two companies and net to zero. A document with intercompany lines is
    ``eliminated`` in full if all their references are matched. Otherwise it is ``unmatched`` and
    remains in the ``consolidated`` total.
    """
    lines = booked_lines(ledger).withColumn("year", col("fiscal_year").cast("int"))
    amounts = distinct_lines(
        lines, "year", *_STATEMENT_LINE, signed_amount().alias("amount")
    )
    combined = amounts.groupBy("year", *_STATEMENT_LINE).agg(
        sum_amount("amount").alias("combined")
    )
    intercompany_amounts = (
        amounts.withColumnRenamed("year", "booked")
        .transform(
            join_back, _intercompany_match_status(lines, ledger), ["document_number"]
        )
        .filter(col("booked") <= col("year"))
    )
    consolidated = difference("combined", "eliminated")
    prior_year_balance = lag(consolidated).over(
        Window.partitionBy(*_STATEMENT_LINE).orderBy("year")
    )
    return (
        union_all([_explode_through_last_year(combined, ledger), intercompany_amounts])
        .groupBy("year", *_STATEMENT_LINE)
        .agg(
            sum_amount("combined").alias("combined"),
            sum_amount("amount", where=col("agrees")).alias("eliminated"),
            sum_amount("amount", where=~col("agrees")).alias("unmatched"),
        )
        .select(
            col("year").cast("string").alias("fiscal_year"),
            *_STATEMENT_LINE,
            "combined",
            "eliminated",
            "unmatched",
            consolidated.alias("consolidated"),
            difference(consolidated, zero_if_null(prior_year_balance)).alias(
                "year_change"
            ),
        )
    )


def _intercompany_match_status(lines: DataFrame, ledger: Ledger) -> DataFrame:
    """Return each intercompany document's match flag, ``agrees``, per ``year`` since posting."""
    intercompany_lines = distinct_lines(
        lines.filter(has_fs_line_item(GROUP_RECEIVABLES, GROUP_PAYABLES)),
        "year",
        "company_code_key",
        "fs_line_item",
        signed_amount().alias("amount"),
        match_reference().alias("reference"),
    ).transform(_explode_through_last_year, ledger)
    is_matched = (
        col("reference").isNotNull()
        & (F.min("fs_line_item") != F.max("fs_line_item"))
        & (F.min("company_code_key") != F.max("company_code_key"))
        & (sum_amount("amount") == 0)
    )
    reference_status = intercompany_lines.groupBy("reference", "year").agg(
        is_matched.alias("agrees")
    )
    return (
        join_back(intercompany_lines, reference_status, ["reference", "year"])
        .groupBy("document_number", "year")
        .agg(every("agrees").alias("agrees"))
    )


def _explode_through_last_year(rows: DataFrame, ledger: Ledger) -> DataFrame:
    return rows.withColumn(
        "year", explode(sequence("year", lit(ledger.calendar.last_year)))
    )
