"""Fiscal calendar with monthly periods, where the fiscal year is the calendar year."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    format_string,
    lit,
    lpad,
    make_date,
    when,
)

from ledgerwright.functions.money import integer_divide

MONTHS = 12


def _first_day(year: Column, month: Column) -> Column:
    return make_date(year, month, lit(1))


_DESCRIPTIONS = {
    "fiscal_year": lambda year, month: year.cast("string"),
    "fiscal_period": lambda year, month: lpad(month.cast("string"), 3, "0"),
    "posting_date": _first_day,
    "calendar_year": lambda year, month: year,
    "calendar_month": lambda year, month: month,
    "calendar_quarter": lambda year, month: integer_divide(month + 2, 3).cast("int"),
    "month_name": lambda year, month: date_format(_first_day(year, month), "MMMM"),
    "period_start_date": _first_day,
    "period_end_date": lambda year, month: F.last_day(_first_day(year, month)),
}


@dataclass(frozen=True)
class FiscalCalendar:
    """Monthly periods from January of ``first_year`` (period 1) to December of ``last_year``.

    All period attributes are computed from the period key, so reports need no join with a
    calendar table and the period range filter is pushed down to the Parquet scan.
    """

    first_year: int = 2022
    last_year: int = 2025

    def __post_init__(self) -> None:
        if self.last_year < self.first_year:
            raise ValueError(f"the calendar ends in {self.last_year}, before it starts")

    @property
    def last_period(self) -> int:
        return (self.last_year - self.first_year + 1) * MONTHS

    @property
    def first_day(self) -> date:
        return date(self.first_year, 1, 1)

    @property
    def last_day(self) -> date:
        return date(self.last_year, 12, 31)

    @property
    def start_of_last_year(self) -> date:
        return date(self.last_year, 1, 1)

    def has_period(self) -> Column:
        """Return whether a row's ``fiscal_period_key`` is within this calendar."""
        return col("fiscal_period_key").between(1, self.last_period)

    def has_day(self, date_col: str) -> Column:
        return col(date_col).between(self.first_day, self.last_day)

    def period_of(self, date_col: str) -> Column:
        """Return the period key for a date, or null if the date is outside the calendar."""
        period_key = (F.year(date_col) - self.first_year) * MONTHS + F.month(date_col)
        return when(self.has_day(date_col), period_key).cast("bigint")

    def describe(self, *names: str) -> list[Column]:
        """Derive the named calendar columns (all by default) from ``fiscal_period_key``.

        The columns are null for periods outside the calendar.
        """
        month_offset = when(self.has_period(), col("fiscal_period_key") - 1).cast("int")
        year = (integer_divide(month_offset, MONTHS) + self.first_year).cast("int")
        month = month_offset % MONTHS + 1
        return [
            _DESCRIPTIONS[name](year, month).alias(name)
            for name in names or _DESCRIPTIONS
        ]

    def periods(self, spark: SparkSession) -> DataFrame:
        """Return the calendar as a dimension table with one row per month."""
        keys_df = spark.range(1, self.last_period + 1, numPartitions=1).toDF(
            "fiscal_period_key"
        )
        return keys_df.select("fiscal_period_key", *self.describe())


DEFAULT_CALENDAR = FiscalCalendar()


def month_label() -> Column:
    """Return a row's month label, e.g. 2024-03."""
    return format_string("%s-%02d", "fiscal_year", "calendar_month")


def quarter_label() -> Column:
    """Return a row's quarter label, e.g. 2024-Q3."""
    return format_string("%s-Q%d", "fiscal_year", "calendar_quarter")
