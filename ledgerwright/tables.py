"""Table definitions for the star schema and its source feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from ledgerwright.functions.money import AMOUNT_TYPE, RATE_TYPE


@dataclass(frozen=True)
class Table:
    """A table definition: name, columns with their SQL types, and optional partition column."""

    name: str
    types: Mapping[str, str]
    partition_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{column}` {sql_type}" for column, sql_type in self.types.items()
        )

    @property
    def label(self) -> str:
        """The display name, such as Gl Account."""
        return (
            self.name.removeprefix("dim_")
            .removeprefix("fact_")
            .replace("_", " ")
            .title()
        )

    def extended(self, name: str, **types: str) -> Table:
        """Derive an unpartitioned table with additional columns, such as a quarantine table."""
        return Table(name, {**self.types, **types})

    def narrowed(self, name: str, *columns: str, **types: str) -> Table:
        """Derive an unpartitioned table with the selected ``columns`` plus any in ``types``."""
        return Table(name, {column: self.types[column] for column in columns} | types)


@dataclass(frozen=True)
class Dimension(Table):
    """A dimension table: a surrogate key, a natural key, then string attributes.

    Most dimensions describe the organisation and stay small regardless of posting volume.
    ``grows`` marks those that grow with the ledger.
    """

    grows: bool = False

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def code(self) -> str:
        return self.columns[1]

    @property
    def attributes(self) -> list[str]:
        return self.columns[2:]


def _dimension(
    name: str, code: str, attributes: list[str], grows: bool = False
) -> Dimension:
    types = {f"{code}_key": "bigint", **dict.fromkeys([code, *attributes], "string")}
    return Dimension(name, types, grows=grows)


COMPANIES = _dimension(
    "dim_company_code",
    "company_code",
    ["company_name", "country", "currency", "region"],
)
ACCOUNTS = _dimension(
    "dim_gl_account",
    "gl_account",
    ["gl_account_name", "account_type", "account_group", "fs_line_item"],
)
COST_CENTERS = _dimension(
    "dim_cost_center",
    "cost_center",
    ["cost_center_name", "department", "responsible_person", "hierarchy_area"],
    grows=True,
)
PROFIT_CENTERS = _dimension(
    "dim_profit_center",
    "profit_center",
    ["profit_center_name", "segment", "business_area"],
)
DOCUMENT_TYPES = _dimension(
    "dim_document_type", "doc_type", ["doc_type_name", "category"]
)

FISCAL_PERIODS = Table(
    "dim_fiscal_period",
    {
        "fiscal_period_key": "bigint",
        "fiscal_year": "string",
        "fiscal_period": "string",
        "posting_date": "date",
        "calendar_year": "int",
        "calendar_month": "int",
        "calendar_quarter": "int",
        "month_name": "string",
        "period_start_date": "date",
        "period_end_date": "date",
    },
)

POSTINGS = Table(
    "fact_gl_posting",
    {
        "document_number": "string",
        "line_item": "int",
        "company_code_key": "bigint",
        "gl_account_key": "bigint",
        "cost_center_key": "bigint",
        "profit_center_key": "bigint",
        "fiscal_period_key": "bigint",
        "doc_type_key": "bigint",
        "posting_date": "date",
        "amount_local": AMOUNT_TYPE,
        "amount_usd": AMOUNT_TYPE,
        "debit_credit": "string",
        "tax_code": "string",
        "reference": "string",
        "document_header_text": "string",
        "created_by": "string",
        "entered_at": "timestamp_ntz",
    },
    partition_by="fiscal_period_key",
)

# The composite key of a posting line; rows with the same key are duplicates.
LINE_KEY = ["document_number", "line_item"]
# The business columns of a line, excluding its entry timestamp.
POSTING_COLUMNS = [column for column in POSTINGS.columns if column != "entered_at"]
# The status of an ingested line that passed validation.
LOADED = "loaded"

SOURCE_DOCUMENTS = Table(
    "source_documents",
    {
        "document_id": "bigint",
        "revision": "int",
        "company_code": "string",
        "cost_center": "string",
        "profit_center": "string",
        "doc_type": "string",
        "posting_date": "date",
        "base_amount": "double",
        "fx_rate": "double",
        "usd_rate": "double",
        "account_selector": "bigint",
        "tax_code": "string",
        "reference": "string",
        "document_header_text": "string",
        "created_by": "string",
        "entered_at": "timestamp_ntz",
    },
)
REJECTED_DOCUMENTS = SOURCE_DOCUMENTS.extended("rejected_documents", reason="string")

JOURNAL_MESSAGES = Table(
    "journal_messages",
    {"message_id": "bigint", "sent_at": "timestamp_ntz", "payload": "string"},
)
COST_CENTER_CHANGES = Table(
    "cost_center_changes",
    {
        "change_id": "bigint",
        "cost_center": "string",
        "change_type": "string",
        "changed_at": "timestamp_ntz",
        **dict.fromkeys(COST_CENTERS.attributes, "string"),
    },
)
ALLOCATION_RULES = Table(
    "allocation_rules",
    {"sender_key": "bigint", "receiver_key": "bigint", "weight": "int"},
)
POSTING_EXTRACTS = Table(
    "posting_extracts",
    {
        "file_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp_ntz",
        "file_text": "string",
    },
)
SUBLEDGER_LINES = POSTINGS.narrowed(
    "subledger_lines",
    *LINE_KEY,
    partner_key="bigint",
    currency="string",
    amount_original=AMOUNT_TYPE,
)
CLOSING_RATES = Table(
    "closing_rates",
    {"rate_id": "bigint", "currency": "string", "rate_date": "date", "rate": RATE_TYPE},
)
BUDGETS = Table(
    "budgets",
    {
        "budget_id": "bigint",
        "cost_center_key": "bigint",
        "gl_account_key": "bigint",
        "fiscal_period_key": "bigint",
        "version": "int",
        "status": "string",
        "amount": AMOUNT_TYPE,
    },
)

MASTER_DATA = (COMPANIES, ACCOUNTS, COST_CENTERS, PROFIT_CENTERS, DOCUMENT_TYPES)
WAREHOUSE_TABLES = (
    COMPANIES,
    ACCOUNTS,
    COST_CENTERS,
    PROFIT_CENTERS,
    FISCAL_PERIODS,
    DOCUMENT_TYPES,
    POSTINGS,
)
