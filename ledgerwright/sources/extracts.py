"""Read and parse posting extracts: pipe-delimited text files with a header row.

Each file declares its own columns, in any case and order, which Spark's CSV reader cannot handle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    convert_timezone,
    first,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from ledgerwright.functions.conditions import all_of, are_present, first_failure
from ledgerwright.functions.lines import line_count
from ledgerwright.functions.parsing import matches_pattern, parse_value
from ledgerwright.functions.text import ascii_upper
from ledgerwright.sources.scratch import materialize
from ledgerwright.tables import LINE_KEY, LOADED, POSTING_COLUMNS, POSTINGS, Table

# A file is identified by its path and modification time (UTC), which is also its lines' entry time.
LOADED_EXTRACTS = Table(
    "loaded_extracts", {"file_path": "string", "entered_at": "timestamp_ntz"}
)
REJECTED_EXTRACT_LINES = Table(
    "rejected_extract_lines",
    {
        "file_path": "string",
        "line_no": "bigint",
        "raw_text": "string",
        "status": "string",
    },
)


def read_extract_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-empty data lines of all files, with ``line_no`` and their file's ``header``.

    Large files are read as parallel input splits. A line's number is its position in its split plus
    the line count of the file's preceding splits, so no task needs to hold a whole file.
    """
    split_key = ["file_path", "split_start"]
    modified_at = col("_metadata.file_modification_time").cast("timestamp_ntz")
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            col("_metadata.file_path").alias("file_path"),
            col("_metadata.file_block_start").alias("split_start"),
            convert_timezone(None, lit("UTC"), modified_at).alias("entered_at"),
            monotonically_increasing_id().alias("position"),
            regexp_replace("value", r"\r\z", "").alias("raw_text"),
        )
    )
    file_window = Window.partitionBy("file_path").orderBy("split_start")
    line_offset = F.sum("lines").over(file_window) - col("lines")
    splits = materialize(
        lines.groupBy(*split_key)
        .agg(
            line_count().alias("lines"),
            F.min("position").alias("first_position"),
            min_by("raw_text", "position").alias("first_line"),
        )
        .select(
            *split_key,
            (line_offset + 1 - col("first_position")).alias("shift"),
            first("first_line").over(file_window).alias("header"),
        )
        .withColumn("header", _parse_header(col("header")))
    )
    return (
        lines.join(splits, split_key)
        .withColumn("line_no", col("position") + col("shift"))
        .filter((col("line_no") > 1) & (col("raw_text") != ""))
        .select("file_path", "line_no", "entered_at", "header", "raw_text")
    )


def split_extracts(files: DataFrame) -> DataFrame:
    """Return data lines like ``read_extract_lines``, from a DataFrame with one row per file."""
    return (
        files.withColumn("lines", split("file_text", r"\r?\n|\r\z"))
        .withColumn("header", _parse_header(col("lines")[0]))
        .select("*", posexplode_outer("lines").alias("index", "raw_text"))
        .filter((col("index") > 0) & (col("raw_text") != ""))
        .select(
            "file_id",
            col("file_name").alias("file_path"),
            (col("index") + 1).alias("line_no"),
            col("landed_at").alias("entered_at"),
            "header",
            "raw_text",
        )
    )


def _split_fields(line: Column) -> Column:
    return split(line, r"\|")


def _parse_header(header: Column) -> Column:
    """Return the field count (``width``) and each posting column's 0-based index (-1 if absent)."""
    names = transform(_split_fields(header), lambda name: ascii_upper(trim(name)))
    return struct(
        size(names).alias("width"),
        *[
            (array_position(names, name.upper()) - 1).cast("int").alias(name)
            for name in POSTING_COLUMNS
        ],
    )


def parse_extract_lines(lines: DataFrame) -> DataFrame:
    """Add a validation ``status`` to each line and, for valid lines, the typed posting columns.

    Empty fields, NaN values and columns missing from the file become null.
    """

    def get_raw_field(name: str) -> Column:
        field = trim(get("fields", col("header")[name]))
        return when(~matches_pattern(field, "(?i:nan)?"), field)

    parsed = (
        lines.withColumn("fields", _split_fields(col("raw_text")))
        .withColumns(
            {f"written_{name}": get_raw_field(name) for name in POSTING_COLUMNS}
        )
        .withColumns(
            {
                name: parse_value(col(f"written_{name}"), POSTINGS.types[name])
                for name in POSTING_COLUMNS
            }
        )
    )
    status = first_failure(
        field_count=size("fields") == col("header.width"),
        bad_value=all_of(
            col(name).isNull() == col(f"written_{name}").isNull()
            for name in POSTING_COLUMNS
        ),
        no_key=are_present(*LINE_KEY),
        otherwise=LOADED,
    )
    is_loaded = col("status") == LOADED
    return parsed.withColumn("status", status).select(
        *lines.drop("header").columns,
        "status",
        *[when(is_loaded, col(name)).alias(name) for name in POSTING_COLUMNS],
    )
