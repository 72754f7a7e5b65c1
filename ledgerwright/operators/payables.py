"""Accounts payable controls: duplicate invoices and segregation-of-duties conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, sequence, some, unix_date

from ledgerwright.distributed.joins import join_back, join_many_to_many
from ledgerwright.distributed.similarity import one_edit_apart
from ledgerwright.functions.lines import (
    PAYABLES,
    debit_total,
    is_credit,
    is_positive,
    line_count,
    has_fs_line_item,
)
from ledgerwright.functions.money import sum_amount
from ledgerwright.functions.text import match_reference, normalize_reference
from ledgerwright.ledger import Ledger
from ledgerwright.operators.cleaning import distinct_lines
from ledgerwright.sources.scratch import materialize

_BLOCKING_KEY = ["company_code_key", "amount"]


def _payable_lines(ledger: Ledger) -> DataFrame:
    """Return accounts payable lines with positive amounts: bills (credits), payments (debits)."""
    accounts = ledger.accounts.filter(has_fs_line_item(PAYABLES))
    return ledger.postings.filter(is_positive()).join(
        accounts, "gl_account_key", "left_semi"
    )


def duty_conflicts(ledger: Ledger) -> DataFrame:
    """Find users who entered both a supplier bill and a payment with the same reference.

    The amounts need not match. Segregation of duties is the basic control against paying
    fictitious bills. ``cases`` counts the distinct references, and ``paid`` sums the user's
    payments against them.
    """
    case_key = ["company_code_key", "created_by", "reference"]
    lines = (
        _payable_lines(ledger)
        .withColumn("reference", match_reference())
        .dropna(subset=case_key)
    )
    return (
        distinct_lines(lines, *case_key, "debit_credit", "amount_local")
        .groupBy(*case_key)
        .agg(some(is_credit()).alias("billed"), debit_total().alias("paid"))
        .filter(col("billed") & (col("paid") > 0))
        .join(ledger.companies, "company_code_key")
        .groupBy("company_code", "created_by")
        .agg(line_count().alias("cases"), sum_amount("paid").alias("paid"))
    )


def duplicate_invoice_candidates(ledger: Ledger, within_days: int = 30) -> DataFrame:
    """Find pairs of bills with the same company and amount, close dates and similar references.

    References are normalized to alphanumeric characters and may differ by one edit. Similar
    references are found first, so bills are paired by an equi-join on company, amount, reference
    and date bucket. Hot keys from recurring references are spread across tasks.
    """
    bills = materialize(_bills_with_repeated_amount(ledger))
    # Deduplicate a document's identical lines to search once; they never pair with each other.
    distinct_bills = bills.drop("line").distinct()
    similar_references = one_edit_apart(bills, _BLOCKING_KEY, "mark", "sought")
    probe_rows = distinct_bills.withColumn("sought", col("mark")).unionByName(
        distinct_bills.join(similar_references, [*_BLOCKING_KEY, "mark"])
    )

    date_bucket = floor(col("day") / (within_days + 1))
    first = _prefix_bill_columns(
        "first",
        probe_rows.withColumn(
            "stretch", explode(sequence(date_bucket - 1, date_bucket + 1))
        ),
    ).withColumnRenamed("sought", "second_mark")
    second = _prefix_bill_columns(
        "second", distinct_bills.withColumn("stretch", date_bucket)
    )
    days_apart = F.abs(col("first_day") - col("second_day"))
    pairs = join_many_to_many(
        first, second, [*_BLOCKING_KEY, "second_mark", "stretch"]
    ).filter(
        (col("first_document") < col("second_document")) & (days_apart <= within_days)
    )

    for side in ("first", "second"):
        join_keys = [*_BLOCKING_KEY, f"{side}_document", f"{side}_mark", f"{side}_day"]
        pairs = pairs.join(_prefix_bill_columns(side, bills), join_keys)
    return pairs.select(
        "first_document",
        "first_line",
        "second_document",
        "second_line",
        "amount",
        days_apart.alias("days_apart"),
        (col("first_mark") != col("second_mark")).cast("int").alias("edits"),
    )


def _bills_with_repeated_amount(ledger: Ledger) -> DataFrame:
    """Return supplier bills that share a company and amount with another bill; most do not."""
    bills = (
        _payable_lines(ledger)
        .filter(is_credit())
        .dropna(subset=["company_code_key", "posting_date"])
        .transform(
            distinct_lines,
            "company_code_key",
            col("amount_local").alias("amount"),
            unix_date("posting_date").alias("day"),
            normalize_reference().alias("mark"),
        )
        .filter(col("mark") != "")
        .withColumnsRenamed({"document_number": "document", "line_item": "line"})
    )
    repeated_keys = bills.groupBy(*_BLOCKING_KEY).count().filter(col("count") > 1)
    return join_back(bills, repeated_keys, _BLOCKING_KEY, "left_semi")


def _prefix_bill_columns(prefix: str, bills: DataFrame) -> DataFrame:
    columns = ("document", "line", "day", "mark")
    return bills.withColumnsRenamed({name: f"{prefix}_{name}" for name in columns})
