"""Line-level ledger detail, with surrogate keys resolved to business codes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerwright.ledger import Ledger
from ledgerwright.operators.cleaning import distinct_lines
from ledgerwright.tables import LINE_KEY, MASTER_DATA, POSTINGS, Table

_LABEL_COLUMNS = [
    "company_code",
    "gl_account",
    "account_type",
    "fs_line_item",
    "cost_center",
    "department",
    "profit_center",
    "segment",
    "doc_type",
]
_PERIOD_COLUMNS = ["fiscal_year", "fiscal_period"]
_FACT_COLUMNS = ["posting_date", "amount_local", "debit_credit"]

POSTING_DETAIL = Table(
    "posting_detail",
    {
        name: POSTINGS.types.get(name, "string")
        for name in [*LINE_KEY, *_LABEL_COLUMNS, *_PERIOD_COLUMNS, *_FACT_COLUMNS]
    },
)


def posting_detail(ledger: Ledger) -> DataFrame:
    """Return deduplicated posting lines with their dimension labels, for drill-through.

    A line with an unmatched key is kept, with nulls for that dimension's labels only.
    """
    dimension_keys = [dimension.key for dimension in MASTER_DATA]
    lines = distinct_lines(
        ledger.postings, *dimension_keys, "fiscal_period_key", *_FACT_COLUMNS
    )
    for dimension in MASTER_DATA:
        lines = lines.join(ledger.read(dimension), dimension.key, "left")
    return lines.select(
        *LINE_KEY,
        *_LABEL_COLUMNS,
        *ledger.calendar.describe(*_PERIOD_COLUMNS),
        *_FACT_COLUMNS,
    )
