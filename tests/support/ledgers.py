"""Master data for a small test company, with factories for posting lines and source documents."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerwright import Ledger, open_ledger, tables
from ledgerwright.tables import Table

INPUT_TABLES = (
    *tables.MASTER_DATA,
    tables.POSTINGS,
    tables.SOURCE_DOCUMENTS,
    tables.JOURNAL_MESSAGES,
    tables.COST_CENTER_CHANGES,
    tables.ALLOCATION_RULES,
    tables.POSTING_EXTRACTS,
    tables.SUBLEDGER_LINES,
    tables.CLOSING_RATES,
    tables.BUDGETS,
)
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(12,6)": pa.decimal128(12, 6),
}

# Surrogate keys deliberately sort in a different order from the business codes.
CASH = 19
DEBTORS = 18
PLANT = 17
CREDITORS = 16
RESERVES = 15
SALES, FEES, RENT, WAGES = 14, 13, 12, 11
GROUP_DEBTORS = 23
GROUP_CREDITORS = 22
OTHER_DEBTORS = 21
MASTER_DATA = {
    "dim_company_code": [
        (1, "0200", "North", "Norland", "EUR", "Coast"),
        (2, "0100", "Isles", "Islandia", "GBP", "Coast"),
    ],
    "dim_gl_account": [
        (CASH, "1000", "Bank", "Asset", "Current", "Cash"),
        (DEBTORS, "1100", "Debtors", "Asset", "Current", "Receivables"),
        (OTHER_DEBTORS, "1150", "Other debtors", "Asset", "Current", "Receivables"),
        (GROUP_DEBTORS, "1200", "Owed by group", "Asset", "Group", "Group Receivables"),
        (PLANT, "1500", "Plant", "Asset", "Fixed", "PPE"),
        (CREDITORS, "2000", "Creditors", "Liability", "Current", "Payables"),
        (
            GROUP_CREDITORS,
            "2200",
            "Owed to group",
            "Liability",
            "Group",
            "Group Payables",
        ),
        (RESERVES, "3000", "Reserves", "Equity", "Equity", "Reserves"),
        (SALES, "4000", "Sales", "Revenue", "Trading", "Sales"),
        (FEES, "4100", "Fees", "Revenue", "Trading", "Fees"),
        (RENT, "6000", "Rent", "Expense", "Overheads", "Premises"),
        (WAGES, "6100", "Wages", "Expense", "Overheads", "Staff"),
    ],
    "dim_cost_center": [
        (1, "K3", "Shop", "Retail", "Owner 1", "Field"),
        (2, "K2", "Canteen", "Services", "Owner 2", "Office"),
        (3, "K1", "Workshop", "Making", "Owner 3", "Plant"),
    ],
    "dim_profit_center": [
        (1, "P1", "Pumps", "Machines", "Trade"),
        (2, "P2", "Rugs", "Home", "Trade"),
    ],
    "dim_document_type": [
        (1, "CI", "Customer bill", "AR"),
        (2, "SI", "Supplier bill", "AP"),
        (3, "FA", "Purchase of plant", "Asset"),
        (4, "JE", "Journal", "GL"),
    ],
}


def line(number, item, account, side, amount, day="2024-01-15", **overrides) -> dict:
    """Build a posting line, deriving its period and entry time from ``day`` unless overridden."""
    posting_date = date.fromisoformat(day)
    return {
        "document_number": f"{number:010d}",
        "line_item": item,
        "company_code_key": 1,
        "gl_account_key": account,
        "cost_center_key": 1,
        "profit_center_key": 1,
        "fiscal_period_key": (posting_date.year - 2022) * 12 + posting_date.month,
        "doc_type_key": 4,
        "posting_date": posting_date,
        "amount_local": None if amount is None else Decimal(amount),
        "amount_usd": None if amount is None else Decimal(amount),
        "debit_credit": side,
        "created_by": "clerk",
        "entered_at": datetime.fromisoformat(f"{day} 12:00"),
        **overrides,
    }


def entry(number, debit, credit, amount, day="2024-01-15", **overrides) -> list[dict]:
    """Build a balanced journal entry with one debit line and one credit line."""
    return [
        line(number, 1, debit, "D", amount, day, **overrides),
        line(number, 2, credit, "C", amount, day, **overrides),
    ]


def document(document_id, **overrides) -> dict:
    """Build a source document from defaults that are valid for posting, plus any ``overrides``."""
    return {
        "document_id": document_id,
        "revision": 1,
        "company_code": "0200",
        "cost_center": "K3",
        "profit_center": "P1",
        "doc_type": "CI",
        "posting_date": date(2024, 2, 29),
        "base_amount": 100.0,
        "fx_rate": 1.15,
        "usd_rate": 1.1,
        "account_selector": 0,
        "entered_at": datetime(2024, 3, 1, 9),
        **overrides,
    }


def write_table(path: Path, table: Table, rows: list) -> None:
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in table.types.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, rows_by_table: dict[str, list]) -> str:
    """Write all input tables as Parquet. Tables missing from ``rows_by_table`` are empty."""
    for table in INPUT_TABLES:
        write_table(
            data_dir / f"{table.name}.parquet", table, rows_by_table.get(table.name, [])
        )
    return str(data_dir)


class LedgerBuilder:
    """Build test company ledgers from posting lines and any other tables passed by name."""

    def __init__(self, spark, tmp_path_factory):
        self._spark = spark
        self._folders = tmp_path_factory

    def folder(self, lines=(), **table_overrides) -> str:
        rows_by_table = {
            **MASTER_DATA,
            tables.POSTINGS.name: list(lines),
            **table_overrides,
        }
        return write_tables(self._folders.mktemp("ledger"), rows_by_table)

    def ledger(self, lines=(), **table_overrides) -> Ledger:
        return open_ledger(self._spark, self.folder(lines, **table_overrides))
