"""Sessionization of each user's entries. A gap of more than 30 minutes starts a new session."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit, unix_date, window
from pyspark.sql.streaming import DataStreamWriter

from ledgerwright.functions.lines import debit_total, line_count
from ledgerwright.functions.money import TOTAL_TYPE, sum_amount
from ledgerwright.ledger import Ledger
from ledgerwright.operators.cleaning import union_all
from ledgerwright.sources.scratch import materialize
from ledgerwright.sources.store import DraftVersion, Store
from ledgerwright.streaming.sinks import (
    DAYS_PER_RANGE,
    KeyedTable,
    day_range,
    build_store_writer,
)
from ledgerwright.tables import Table

SESSION_GAP = timedelta(minutes=30)

SESSIONS = KeyedTable(
    Table(
        "entry_sessions",
        {
            "created_by": "string",
            "session_start": "timestamp_ntz",
            "session_end": "timestamp_ntz",
            "lines": "bigint",
            "debit_total": TOTAL_TYPE,
        },
    ),
    ["created_by", "session_start"],
    day_range("session_end"),
)
# Tracks the longest stored session in days, which bounds how long after a line its session can end.
_LONGEST_SESSION_KEY = "longest_session_days"


def track_sessions(ledger: Ledger, store: Store) -> DataStreamWriter:
    """Maintain each user's sessions. A late line can extend a stored session or merge two.

    Spark's session windows would send all lines of a high-volume user, such as a feeder system, to
    one task. To avoid this skew, lines are pre-aggregated into 30-minute windows, so the number of
    rows sorted per user is bounded by the time span.
    """

    def process_batch(draft: DraftVersion, batch_df: DataFrame) -> None:
        partials = materialize(_build_partial_sessions(batch_df))
        max_span_days = draft.notes.get(_LONGEST_SESSION_KEY, 0)
        days = (
            partials.select(unix_date(col("session_start").cast("date")))
            .distinct()
            .collect()
        )
        candidate_ranges = {
            key_range
            for (day,) in days
            for key_range in range(
                (day - 1) // DAYS_PER_RANGE,
                (day + 1 + max_span_days) // DAYS_PER_RANGE + 1,
            )
        }
        existing = SESSIONS.read(draft, candidate_ranges)
        merged = materialize(merge_sessions(union_all([partials, existing])))
        SESSIONS.upsert(
            draft, merged.subtract(existing), removed=existing.subtract(merged)
        )
        (span_days,) = merged.agg(
            F.max(datediff("session_end", "session_start"))
        ).first()
        draft.notes[_LONGEST_SESSION_KEY] = max(max_span_days, span_days or 0)

    return build_store_writer(
        ledger.postings.dropna(subset="created_by"), store, process_batch
    )


def _session_gap() -> Column:
    return lit(SESSION_GAP)


def _build_partial_sessions(lines: DataFrame) -> DataFrame:
    """Aggregate lines per user and ``SESSION_GAP``-sized window, which cannot span two sessions."""
    tumbling_window = window("entered_at", f"{SESSION_GAP.total_seconds():.0f} seconds")
    return (
        lines.groupBy("created_by", tumbling_window)
        .agg(
            F.min("entered_at").alias("session_start"),
            F.max("entered_at").alias("session_end"),
            line_count().alias("lines"),
            debit_total().alias("debit_total"),
        )
        .drop("window")
    )


def merge_sessions(partials: DataFrame) -> DataFrame:
    """Merge each user's partial sessions that overlap or are at most ``SESSION_GAP`` apart."""
    user_window = Window.partitionBy("created_by").orderBy("session_start")
    max_prior_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partials.withColumn(
            "after_pause", col("session_start") > max_prior_end + _session_gap()
        )
        .withColumn("session", count_if("after_pause").over(user_window))
        .groupBy("created_by", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("lines").alias("lines"),
            sum_amount("debit_total").alias("debit_total"),
        )
        .drop("session")
    )
