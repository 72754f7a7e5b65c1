"""Storage-independent access to the tables of a general ledger."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession

from ledgerwright import tables
from ledgerwright.functions.periods import DEFAULT_CALENDAR, FiscalCalendar
from ledgerwright.sources.parquet import ParquetFolder
from ledgerwright.sources.store import Store
from ledgerwright.tables import Table

# Warehouse metadata key for the year range that its period keys are based on.
CALENDAR_METADATA_KEY = "calendar"
YEARS_CONF_KEY = "spark.ledgerwright.years"


class TableSource(Protocol):
    def has(self, table: Table) -> bool: ...

    def read(self, table: Table) -> DataFrame: ...

    def stream(self, table: Table, **options: Any) -> DataFrame: ...


@dataclass(frozen=True)
class Ledger:
    """Exposes a ledger's tables as DataFrames, loading each one on demand.

    ``frames`` take precedence over ``source``, so any report can be run on a subset of a ledger::

        company_pnl(ledger.with_postings(ledger.postings.where("tax_code = 'T21'")))
    """

    spark: SparkSession
    source: TableSource | None = None
    calendar: FiscalCalendar = DEFAULT_CALENDAR
    frames: Mapping[str, DataFrame] = field(default_factory=dict)

    def has(self, table: Table) -> bool:
        return (
            table.name in self.frames
            or self._stores(table)
            or table is tables.FISCAL_PERIODS
        )

    def read(self, table: Table) -> DataFrame:
        if table.name in self.frames:
            return self.frames[table.name]
        if self._stores(table):
            return self.source.read(table)
        if table is tables.FISCAL_PERIODS:
            return self.calendar.periods(self.spark)
        raise LookupError(f"this ledger has no table {table.name}")

    def _stores(self, table: Table) -> bool:
        return self.source is not None and self.source.has(table)

    def with_table(self, table: Table, df: DataFrame) -> Ledger:
        return replace(self, frames={**self.frames, table.name: df})

    def with_postings(self, postings_df: DataFrame) -> Ledger:
        return self.with_table(tables.POSTINGS, postings_df)

    @property
    def postings(self) -> DataFrame:
        return self.read(tables.POSTINGS)

    @property
    def postings_in_calendar(self) -> DataFrame:
        """Postings whose fiscal period is within the calendar, with ``fiscal_year`` added."""
        in_calendar_df = self.postings.filter(self.calendar.has_period())
        return in_calendar_df.select("*", *self.calendar.describe("fiscal_year"))

    @property
    def companies(self) -> DataFrame:
        return self.read(tables.COMPANIES)

    @property
    def accounts(self) -> DataFrame:
        return self.read(tables.ACCOUNTS)

    @property
    def cost_centers(self) -> DataFrame:
        return self.read(tables.COST_CENTERS)

    @property
    def profit_centers(self) -> DataFrame:
        return self.read(tables.PROFIT_CENTERS)

    @property
    def document_types(self) -> DataFrame:
        return self.read(tables.DOCUMENT_TYPES)

    @property
    def source_documents(self) -> DataFrame:
        return self.read(tables.SOURCE_DOCUMENTS)

    @property
    def cost_center_changes(self) -> DataFrame:
        return self.read(tables.COST_CENTER_CHANGES)

    @property
    def allocation_rules(self) -> DataFrame:
        return self.read(tables.ALLOCATION_RULES)


def get_session_calendar(spark: SparkSession) -> FiscalCalendar:
    """Return the calendar set in the session config (e.g. ``2022-2030``), or the default."""
    years = spark.conf.get(YEARS_CONF_KEY, "")
    if not years:
        return DEFAULT_CALENDAR
    first_year, last_year = years.split("-")
    return FiscalCalendar(int(first_year), int(last_year))


def open_ledger(
    spark: SparkSession, location: str, calendar: FiscalCalendar | None = None
) -> Ledger:
    """Open a published warehouse, or a plain directory with one ``<table>.parquet`` per table.

    A warehouse is pinned to its current snapshot, and its stored calendar takes precedence.
    """
    snapshot = Store(spark, location).snapshot()
    if CALENDAR_METADATA_KEY in snapshot.notes:
        calendar = FiscalCalendar(**snapshot.notes[CALENDAR_METADATA_KEY])
    source = snapshot if snapshot.version else ParquetFolder(spark, location)
    return Ledger(spark, source, calendar or get_session_calendar(spark))
