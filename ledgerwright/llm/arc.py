"""Convert legacy ARC archives (versions 1 and 2) to WARC records."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    length,
    lit,
    md5,
    regexp_replace,
    replace,
    when,
)

from ledgerwright.llm import warc
from ledgerwright.llm.archive_files import parse_files, read_exactly, split_http

# Record header fields for each ARC format version.
_HEADER_FIELDS = {
    1: ("url", "ip_address", "archive_date", "content_type", "length"),
    2: (
        "url",
        "ip_address",
        "archive_date",
        "content_type",
        "result_code",
        "checksum",
        "location",
        "stated_offset",
        "filename",
        "length",
    ),
}
_VERSION_BLOCK = "filedesc://"
_COLUMNS = """offset long, version int, url string, ip_address string, archive_date string,
    content_type string, result_code string, checksum string, location string,
    http_headers binary, payload binary"""


def read_records(files_df: DataFrame) -> DataFrame:
    """Parse ARC files, given as ``path`` and ``content`` columns, into one row per record.

    A version block determines the header fields of subsequent records. Each header specifies its
    record's length, so payloads may contain arbitrary bytes. Corrupt input produces a row with an
    ``error``: ``bad_header`` for lines skipped up to the next valid header, or ``truncated``.
    ``offset`` is in uncompressed bytes. Empty or null files produce no records, and duplicate
    files are not deduplicated.
    """
    return parse_files(files_df, _parse_records, _COLUMNS)


def to_warc(records_df: DataFrame) -> DataFrame:
    """Convert ARC records to WARC records, dropping those with an ``error``.

    Version blocks map to ``warcinfo``, HTTP and DNS responses to ``response``, and all others to
    ``resource``. Record ids are derived from content and location, so they are stable across runs.
    """
    url = col("url")
    is_http = length("http_headers") > 0
    is_version_block = url.startswith(_VERSION_BLOCK)
    record_type = (
        when(is_version_block, "warcinfo")
        .when(is_http | url.startswith("dns:"), "response")
        .otherwise("resource")
    )
    content_type = (
        when(is_http, warc.HTTP_RESPONSE)
        .when(col("content_type").contains("/"), col("content_type"))
        .otherwise("application/octet-stream")
    )
    date = regexp_replace(
        "archive_date", r"(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    record_key = concat_ws(
        " ", "archive", "offset", url, "archive_date", "payload_digest"
    )
    return (
        records_df.filter(col("error").isNull())
        .withColumn("payload_digest", warc.sha1_base32(col("payload")))
        .select(
            _uuid3_urn(record_key).alias("record_id"),
            record_type.alias("record_type"),
            date.alias("date"),
            when(~is_version_block, replace(url, lit(" "), lit("%20"))).alias(
                "target_uri"
            ),
            when(~col("ip_address").isin("-", "0", "0.0.0.0"), col("ip_address")).alias(
                "ip_address"
            ),
            content_type.alias("content_type"),
            "http_headers",
            "payload",
            "payload_digest",
        )
    )


def _uuid3_urn(name: Column) -> Column:
    """Build a version 3 UUID in the URN format used for WARC record ids."""
    pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5(name), pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    version, is_skipping = None, False
    while line := stream.readline():
        if not line.strip():
            continue
        base_record = {"offset": stream.tell() - len(line)}
        text = line.decode(errors="replace").strip()
        # A version block uses the same header layout as the records that follow it.
        versions = (
            [version]
            if version and not text.startswith(_VERSION_BLOCK)
            else _HEADER_FIELDS
        )
        header = next(filter(None, (_parse_header(text, v) for v in versions)), None)
        if header is None:
            if not is_skipping:
                yield base_record | {"error": "bad_header"}
            is_skipping = True
            continue
        version, is_skipping = header["version"], False
        block = read_exactly(stream, int(header["length"]))
        yield base_record | header | (
            {"error": "truncated"} if block is None else split_http(block)
        )


def _parse_header(line: str, version: int) -> dict | None:
    """Parse a header line, or return None if it is invalid.

    Fields are split from the right because old crawlers left unescaped spaces in URLs.
    """
    field_names = _HEADER_FIELDS[version]
    fields = dict(
        zip(field_names, line.rsplit(" ", len(field_names) - 1)), version=version
    )
    is_valid = re.fullmatch("[0-9]{1,18}", fields.get("length", "")) and re.fullmatch(
        "[0-9]{14}", fields["archive_date"]
    )
    return fields if is_valid else None
