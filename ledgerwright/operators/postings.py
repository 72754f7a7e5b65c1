"""Transform source documents into balanced double-entry lines.

Each enrichment step adds columns without dropping documents. Unresolved values become null, and
``validate_documents`` reports the first failed check as the rejection reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    desc,
    format_string,
    inline,
    least,
    lit,
    struct,
    when,
)

from ledgerwright.distributed.hot_keys import apply_per_key
from ledgerwright.distributed.joins import first_per_key
from ledgerwright.functions.conditions import are_present, first_failure
from ledgerwright.functions.lines import CREDIT, DEBIT, line_count
from ledgerwright.functions.money import (
    AMOUNT_TYPE,
    HOME_CURRENCY,
    RATE_TYPE,
    to_decimal_rate,
    zero_if_null,
)
from ledgerwright.functions.periods import FiscalCalendar
from ledgerwright.ledger import Ledger
from ledgerwright.operators.account_rules import determine_accounts
from ledgerwright.tables import (
    COMPANIES,
    COST_CENTERS,
    DOCUMENT_TYPES,
    POSTINGS,
    PROFIT_CENTERS,
    REJECTED_DOCUMENTS,
    Dimension,
)

AMOUNT_CAP = 5_000_000
# The dimensions that a document references by code, in validation order.
CODED_DIMENSIONS = (COMPANIES, COST_CENTERS, PROFIT_CENTERS, DOCUMENT_TYPES)
# Maps each line number to its debit/credit side and account column.
DOUBLE_ENTRY = {1: (DEBIT, "debit"), 2: (CREDIT, "credit")}
_REQUIRED_ATTRIBUTES = ("currency", "category")


def get_latest_revisions(documents: DataFrame) -> DataFrame:
    """Return the latest revision of each document."""
    key = ["document_id"]
    return apply_per_key(
        documents, key, lambda df: first_per_key(df, key, desc("revision"))
    )


def number_documents(documents: DataFrame) -> DataFrame:
    """Add ``document_number``: the id zero-padded to ten characters, never truncated."""
    return documents.withColumn(
        "document_number", format_string("%010d", "document_id")
    )


def resolve_dimension_keys(
    documents: DataFrame,
    ledger: Ledger,
    dimensions: tuple[Dimension, ...] = CODED_DIMENSIONS,
) -> DataFrame:
    """Look up surrogate keys by code, plus the company currency and document type category."""
    for dimension in dimensions:
        attributes = [
            name for name in dimension.attributes if name in _REQUIRED_ATTRIBUTES
        ]
        members = ledger.read(dimension).select(
            dimension.code, dimension.key, *attributes
        )
        documents = documents.join(members, dimension.code, "left")
    return documents


def assign_fiscal_period(documents: DataFrame, calendar: FiscalCalendar) -> DataFrame:
    """Add the ``fiscal_period_key`` of the month containing the posting date."""
    return documents.withColumn("fiscal_period_key", calendar.period_of("posting_date"))


def cap_amounts(documents: DataFrame, cap: float = AMOUNT_CAP) -> DataFrame:
    """Add ``capped_amount``: the base amount limited to ``cap`` and rounded to cents.

    It is null for an amount that is missing, negative, infinite or NaN. The cast uses the double's
    decimal string representation, so 1.005 rounds to 1.01.
    """
    base_amount = col("base_amount")
    is_valid = (base_amount >= 0) & (base_amount < float("inf"))
    capped = when(is_valid, least(base_amount, lit(cap))).cast(AMOUNT_TYPE)
    return documents.withColumn("capped_amount", capped)


def convert_currency(documents: DataFrame, home: str = HOME_CURRENCY) -> DataFrame:
    """Convert the capped amount to ``amount_local`` (home currency) and ``amount_usd``."""
    par_rate = lit(1).cast(RATE_TYPE)
    home_rate = when(col("currency") == home, par_rate).otherwise(
        to_decimal_rate("fx_rate")
    )
    return documents.withColumns(
        {
            "amount_local": (col("capped_amount") * home_rate).cast(AMOUNT_TYPE),
            "amount_usd": (col("capped_amount") * to_decimal_rate("usd_rate")).cast(
                AMOUNT_TYPE
            ),
        }
    )


def get_converted_documents(ledger: Ledger) -> DataFrame:
    """Return the current source documents with converted amounts, including invalid documents."""
    return (
        get_latest_revisions(ledger.source_documents)
        .transform(resolve_dimension_keys, ledger, (COMPANIES,))
        .transform(cap_amounts)
        .transform(convert_currency)
    )


def validate_documents(documents: DataFrame, ledger: Ledger) -> DataFrame:
    """Add the columns required for posting, and a rejection ``reason`` if any is unresolved.

    ``ledger`` supplies the dimensions and the calendar.
    """
    reason = first_failure(
        **{
            dimension.code: are_present(dimension.key) for dimension in CODED_DIMENSIONS
        },
        period=are_present("fiscal_period_key"),
        account=are_present("debit", "credit"),
        amount=are_present("capped_amount"),
        rate=are_present("amount_local", "amount_usd"),
    )
    return (
        number_documents(documents)
        .transform(resolve_dimension_keys, ledger)
        .transform(assign_fiscal_period, ledger.calendar)
        .transform(determine_accounts, ledger.accounts)
        .transform(cap_amounts)
        .transform(convert_currency)
        .withColumn("reason", reason)
    )


def validate_current_documents(ledger: Ledger) -> DataFrame:
    """Validate the latest revision of each source document, with no fallback to older revisions."""
    return validate_documents(get_latest_revisions(ledger.source_documents), ledger)


def rejected_documents(validated: DataFrame) -> DataFrame:
    """Return documents that failed validation, with their source columns and rejection reason."""
    return validated.filter(col("reason").isNotNull()).select(
        *REJECTED_DOCUMENTS.columns
    )


def expand_double_entry(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Expand each accepted document into a debit line and a credit line.

    The two lines differ only in line number, side and account.
    """
    lines = [
        struct(
            lit(line_item).alias("line_item"),
            lit(side).alias("debit_credit"),
            col(account_column)["gl_account_key"].alias("gl_account_key"),
        )
        for line_item, (side, account_column) in DOUBLE_ENTRY.items()
    ]
    accepted = validated.filter(col("reason").isNull()).select(
        "*", inline(array(*lines))
    )
    return accepted.select(*POSTINGS.columns, *extra_columns)


def build_postings(ledger: Ledger) -> DataFrame:
    """Build posting lines for all current source documents that pass validation."""
    return expand_double_entry(validate_current_documents(ledger))


def documents_per_period(ledger: Ledger) -> DataFrame:
    """Return every calendar period with its count of current source documents."""
    counts = (
        assign_fiscal_period(
            get_latest_revisions(ledger.source_documents), ledger.calendar
        )
        .groupBy("fiscal_period_key")
        .agg(line_count().alias("documents"))
    )
    periods = ledger.calendar.periods(ledger.spark).join(
        counts, "fiscal_period_key", "left"
    )
    return periods.withColumn("documents", zero_if_null("documents"))
