"""Read and write WARC 1.0 archives, and deduplicate payloads using revisit records.

Records are rows of ``record_id``, ``record_type``, ``date``, ``target_uri``, ``ip_address``,
``content_type``, ``http_headers``, ``payload`` and ``payload_digest`` (Base32 SHA-1). Revisits
also have ``refers_to``, ``refers_to_uri`` and ``refers_to_date``.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    length,
    lit,
    lpad,
    sha1,
    struct,
    substring,
    translate,
    try_to_timestamp,
    unix_micros,
    when,
)

from ledgerwright.llm.archive_files import (
    parse_files,
    read_exactly,
    read_files,
    split_http,
    write_files,
)
from ledgerwright.llm.columns import bind, temp_column_name
from ledgerwright.sources.scratch import materialize

HTTP_RESPONSE = "application/http; msgtype=response"

# The WARC header field for each column, and the standard revisit profile for identical payloads.
_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "content_type": "Content-Type",
}
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
)
_COLUMNS = ", ".join(f"{name} string" for name in _FIELDS) + (
    ", http_headers binary, payload binary, payload_digest string"
)


def sha1_base32(data: Column) -> Column:
    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = (
            conv(substring(hex_digest, start, 10), 16, 32) for start in (1, 11, 21, 31)
        )
        digits = concat(*[lpad(chunk, 8, "0") for chunk in chunks])
        return translate(
            digits,
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return bind(sha1(data), hex_to_base32)


def mark_revisits(
    records: DataFrame, prefer: Column | None = None, min_bytes: int = 0
) -> DataFrame:
    """Convert responses with duplicate payloads of at least ``min_bytes`` to revisit records.

    The response with the highest ``prefer`` is kept, by default the earliest. Nulls rank last and
    ties are broken by record ID, so rows with the same ID are kept or converted together. A revisit
    retains its HTTP headers and digest but has a null payload. Null payloads count as empty, and
    responses without a digest are never converted.
    """
    if prefer is None:
        prefer = -unix_micros(try_to_timestamp("date"))
    payload_size = coalesce(length("payload"), lit(0))
    dedup_key = when(
        (col("record_type") == "response") & (payload_size >= min_bytes),
        col("payload_digest"),
    )
    temp_col = temp_column_name(records)
    candidate = struct(
        prefer.alias("prefer"), "record_id", "target_uri", "date", "payload_digest"
    )
    originals = materialize(
        records.filter(dedup_key.isNotNull())
        .groupBy("payload_digest")
        .agg(F.max(candidate).alias(temp_col), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .select(temp_col)
    )
    original = col(temp_col)
    is_revisit = col("record_id") != original.record_id
    return (
        records.join(originals, dedup_key == original.payload_digest, "left")
        .withColumns(
            {
                "record_type": when(is_revisit, "revisit").otherwise(
                    col("record_type")
                ),
                "payload": when(is_revisit, lit(None)).otherwise(col("payload")),
                "refers_to": when(is_revisit, original.record_id),
                "refers_to_uri": when(is_revisit, original.target_uri),
                "refers_to_date": when(is_revisit, original.date),
            }
        )
        .drop(temp_col)
    )


def write(records: DataFrame, output_dir: str, gzip_level: int = 1) -> None:
    """Write rows as WARC records to a new directory, with one ``.warc.gz`` file per partition.

    Null or missing columns are omitted from the header. Line breaks in header values become spaces.
    """
    block = concat(*[coalesce(part, lit(b"")) for part in ("http_headers", "payload")])
    fields = {
        field: col(name) for name, field in _FIELDS.items() if name in records.columns
    } | {
        "WARC-Profile": when(
            col("record_type") == "revisit", _IDENTICAL_PAYLOAD_PROFILE
        ),
        "WARC-Payload-Digest": concat(lit("sha1:"), "payload_digest"),
        "WARC-Block-Digest": concat(lit("sha1:"), sha1_base32(block)),
        "Content-Length": length(block).cast("string"),
    }
    header_lines = [
        concat(lit(f"{field}: "), translate(value, "\r\n", "  "))
        for field, value in fields.items()
    ]
    header = concat_ws("\r\n", lit("WARC/1.0"), *header_lines, lit("\r\n"))
    record = concat(header.cast("binary"), block, lit(b"\r\n\r\n"))
    write_files(records, record, output_dir, ".warc.gz", gzip_level)


def read(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's ``.warc`` and ``.warc.gz`` records, adding ``archive`` and ``error``.

    Possible errors are ``bad_header`` (input was skipped up to the next record), ``truncated``,
    ``wrong_digest`` (the block does not match its declared SHA-1) and ``damaged_compression``.
    """
    return parse_files(
        read_files(spark, input_dir, "*.{warc,warc.gz}"), _parse_records, _COLUMNS
    )


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    is_skipping = False
    while line := stream.readline():
        if not line.strip():
            continue
        fields = _parse_header_fields(stream) if line.startswith(b"WARC/1.") else {}
        if not fields.get("content-length", "").isdecimal():
            if not is_skipping:
                yield {"error": "bad_header"}
            is_skipping = True
            continue
        is_skipping = False
        record = {name: fields.get(field.lower()) for name, field in _FIELDS.items()}
        record["payload_digest"] = (
            fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        )
        yield record | _parse_content(
            read_exactly(stream, int(fields["content-length"])), fields
        )


def _parse_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    return fields


def _parse_content(block: bytes | None, fields: dict[str, str]) -> dict:
    if block is None:
        return {"error": "truncated"}
    is_http = fields.get("content-type", "").startswith("application/http")
    content = split_http(block) if is_http else {"http_headers": b"", "payload": block}
    if fields.get("warc-type") == "revisit":
        content["payload"] = None
    algorithm, _, expected_digest = fields.get("warc-block-digest", "").partition(":")
    if algorithm == "sha1":
        digest = hashlib.sha1(block).digest()
        if expected_digest not in (base64.b32encode(digest).decode(), digest.hex()):
            content["error"] = "wrong_digest"
    return content
