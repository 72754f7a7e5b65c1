"""JSON journal entries from upstream systems, each with a header and an array of line items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, every, lit, posexplode_outer, when

from ledgerwright.functions.conditions import are_present, first_failure, holds
from ledgerwright.functions.lines import is_debit_or_credit, signed_amount
from ledgerwright.functions.money import AMOUNT_TYPE
from ledgerwright.functions.parsing import (
    is_json_object,
    matches_pattern,
    parse_json,
    parse_value,
)
from ledgerwright.ledger import Ledger
from ledgerwright.tables import JOURNAL_MESSAGES, LOADED, Table

_PAYLOAD_SCHEMA = """
    document_number string, company_code string, posting_date string, header_text string,
    lines array<struct<gl_account string, cost_center string, debit_credit string, amount string>>
"""
_AMOUNT_PATTERN = r"[0-9]+\.[0-9]{2}"

JOURNAL_LINES = Table(
    "journal_lines",
    {
        "message_id": "bigint",
        "line_item": "int",
        "status": "string",
        "document_number": "string",
        "company_code_key": "bigint",
        "gl_account_key": "bigint",
        "cost_center": "string",
        "posting_date": "date",
        "debit_credit": "string",
        "amount_local": AMOUNT_TYPE,
        "header_text": "string",
    },
)
REFUSED_MESSAGES = JOURNAL_MESSAGES.extended("refused_messages", status="string")


def validate_messages(messages: DataFrame, ledger: Ledger) -> DataFrame:
    """Validate journal messages, accepting or rejecting each one as a whole.

    An accepted message produces one row per line. A rejected message produces a single row with
    its payload and the first failed check as its ``status``. Each message arrives as one row, so
    its window partition is bounded by the size of that row.
    """
    payload = col("payload")
    amount = col("amount")
    headers = (
        messages.dropDuplicates(["message_id"])
        .withColumns(
            {
                "is_json": is_json_object(payload),
                "entry": parse_json(payload, _PAYLOAD_SCHEMA),
            }
        )
        .select(*messages.columns, "is_json", "entry.*")
        .withColumn("posting_date", parse_value(col("posting_date"), "date"))
        .join(
            ledger.companies.select("company_code", "company_code_key"),
            "company_code",
            "left",
        )
    )
    lines = (
        headers.select("*", posexplode_outer("lines").alias("index", "line"))
        .select("*", "line.*", coalesce(col("index") + 1, lit(1)).alias("line_item"))
        .withColumns(
            {
                "amount_local": when(
                    matches_pattern(amount, _AMOUNT_PATTERN),
                    parse_value(amount, AMOUNT_TYPE),
                ),
                "payload": when(col("line_item") == 1, payload),
            }
        )
        .join(
            ledger.accounts.select("gl_account", "gl_account_key"), "gl_account", "left"
        )
    )
    message_window = Window.partitionBy("message_id")
    is_valid_line = holds(is_debit_or_credit()) & are_present(
        "gl_account_key", "amount_local"
    )
    status = first_failure(
        malformed=col("is_json"),
        header=are_present("document_number", "company_code_key", "posting_date"),
        line=every(is_valid_line).over(message_window),
        unbalanced=F.sum(signed_amount()).over(message_window) == 0,
        otherwise=LOADED,
    )
    is_loaded = col("status") == LOADED
    return (
        lines.withColumn("status", status)
        .filter(is_loaded | (col("line_item") == 1))
        .select(
            *JOURNAL_LINES.columns,
            "sent_at",
            when(~is_loaded, payload).alias("payload"),
        )
    )
