"""Incrementally maintain a table of account totals, one batch at a time."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ledgerwright.functions.lines import credit_total, debit_total, line_count
from ledgerwright.functions.money import TOTAL_TYPE, sum_amount
from ledgerwright.sources.store import Store
from ledgerwright.tables import Table

logger = logging.getLogger(__name__)

_TOTALS_KEY = ["company_code_key", "gl_account_key", "fiscal_period_key"]
_APPLIED_BATCHES = "account_totals_batches"

ACCOUNT_TOTALS = Table(
    "account_totals",
    {
        **dict.fromkeys(_TOTALS_KEY, "bigint"),
        "lines": "bigint",
        "debits": TOTAL_TYPE,
        "credits": TOTAL_TYPE,
        "last_batch": "int",
    },
)


def apply_batch(store: Store, batch_id: int, lines: DataFrame) -> bool:
    """Merge a batch of lines into the totals, regardless of their posting periods.

    The batch ID is published atomically with the totals, so a redelivered batch is detected and
    skipped. Returns whether the batch was new.
    """
    if batch_id in store.snapshot().notes.get(_APPLIED_BATCHES, []):
        logger.info("Batch %d was applied before and is skipped", batch_id)
        return False
    batch_totals = lines.groupBy(*_TOTALS_KEY).agg(
        line_count().alias("lines"),
        debit_total().alias("debits"),
        credit_total().alias("credits"),
        lit(batch_id).alias("last_batch"),
    )
    with store.new_version() as draft:
        merged = (
            batch_totals.unionByName(draft.read(ACCOUNT_TOTALS))
            .groupBy(*_TOTALS_KEY)
            .agg(
                F.sum("lines").alias("lines"),
                sum_amount("debits").alias("debits"),
                sum_amount("credits").alias("credits"),
                F.max("last_batch").alias("last_batch"),
            )
        )
        draft.replace_table(ACCOUNT_TOTALS, merged)
        draft.notes.setdefault(_APPLIED_BATCHES, []).append(batch_id)
    return True
