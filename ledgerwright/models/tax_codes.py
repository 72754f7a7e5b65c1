"""Suggest tax codes based on historical usage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, min_by, struct

from ledgerwright.distributed.joins import first_per_key, join_back
from ledgerwright.functions.lines import EXPENSE, REVENUE, line_count, has_account_type
from ledgerwright.ledger import Ledger
from ledgerwright.operators.cleaning import distinct_lines
from ledgerwright.sources.scratch import materialize
from ledgerwright.tables import LINE_KEY

# Grouping keys used to predict a tax code, from most specific to most general.
_CONTEXTS = (
    ["gl_account_key", "country"],
    ["gl_account_key"],
    ["account_type", "fs_line_item"],
)
_FEATURE_COLUMNS = ["gl_account_key", "country", "account_type", "fs_line_item"]
# A code used fewer times than this may be an entry error, so fall back to a more general context.
_MIN_USES = 3


def tax_code_suggestion(ledger: Ledger, cutoff: date | None = None) -> DataFrame:
    """Return a ``suggested`` tax code for each revenue and expense line dated ``cutoff`` or later.

    Uses the most frequent code on earlier lines in the most specific context with enough support.
    By default, predicts the calendar's last year from prior years.
    """
    is_training = col("posting_date") < (cutoff or ledger.calendar.start_of_last_year)
    lines = (
        ledger.postings.join(
            ledger.accounts.filter(has_account_type(REVENUE, EXPENSE)), "gl_account_key"
        )
        .join(ledger.companies, "company_code_key", "left")
        .transform(distinct_lines, "posting_date", "tax_code", *_FEATURE_COLUMNS)
    )
    usage = materialize(
        lines.filter(is_training)
        .dropna(subset="tax_code")
        .groupBy(*_FEATURE_COLUMNS, "tax_code")
        .agg(line_count().alias("uses"))
    )

    predictions = lines.filter(~is_training)
    for level, context_cols in enumerate(_CONTEXTS):
        top_codes = (
            first_per_key(
                _count_uses(usage, context_cols), context_cols, desc("uses"), "tax_code"
            )
            .filter(col("uses") >= _MIN_USES)
            .select(*context_cols, col("tax_code").alias(f"code_{level}"))
        )
        predictions = join_back(predictions, top_codes, context_cols, "left")
    global_mode = _count_uses(usage, []).agg(
        min_by("tax_code", struct(-col("uses"), "tax_code"))
    )
    candidate_cols = [f"code_{level}" for level in range(len(_CONTEXTS))]
    return predictions.select(
        *LINE_KEY,
        "tax_code",
        coalesce(*candidate_cols, global_mode.scalar()).alias("suggested"),
    )


def _count_uses(usage: DataFrame, context_cols: list[str]) -> DataFrame:
    return usage.groupBy(*context_cols, "tax_code").agg(F.sum("uses").alias("uses"))
