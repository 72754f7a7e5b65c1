"""Lossless CSV export of the ledger for auditors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif

from ledgerwright.distributed.hot_keys import deduplicate_and_sort
from ledgerwright.tables import LINE_KEY, POSTINGS

AUDIT_LINES = POSTINGS.extended(
    "audit_lines", company_code="string", fiscal_year="string"
)

# Standard CSV in UTF-8. Nulls are written as empty fields and empty strings as a pair of quotes.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Limit file size: values may contain newlines, so the files are not splittable on read.
_LINES_PER_FILE = 1_000_000


def write_audit_files(lines: DataFrame, path: str) -> None:
    """Write deduplicated lines in document order, partitioned by company and year.

    Company and year are also kept as data columns so that each file is self-contained.
    """
    partition_cols = {"company": "company_code", "year": "fiscal_year"}
    # Empty and null codes map to the same partition directory, so they must sort together.
    export_df = lines.select(*AUDIT_LINES.columns).withColumns(
        {name: nullif(column, lit("")) for name, column in partition_cols.items()}
    )
    writer = deduplicate_and_sort(
        export_df, LINE_KEY, list(partition_cols)
    ).write.partitionBy(*partition_cols)
    writer.options(**_CSV_OPTIONS, maxRecordsPerFile=_LINES_PER_FILE).csv(path)


def read_audit_files(spark: SparkSession, path: str) -> DataFrame:
    # Use a null sentinel that never occurs in the data, so only unquoted empty fields become null.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.schema(AUDIT_LINES.schema).csv(path, recursiveFileLookup=True)


def write_manifest(totals: DataFrame, path: str) -> None:
    """Write control totals, one row per company and year, in the audit files' CSV format."""
    totals.hint("rebalance").write.options(**_CSV_OPTIONS).csv(path)
