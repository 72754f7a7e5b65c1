"""Read and write directories of web archives on any file system that Spark supports."""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, substring_index
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from ledgerwright.sources.files import Location

# Yields the records of one uncompressed archive as dicts keyed by column name.
Parser = Callable[[BinaryIO], Iterator[dict]]

_GZIP_MAGIC = b"\x1f\x8b"
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_BYTES_PER_BATCH = 4 * 2**20


def read_files(spark: SparkSession, input_dir: str, pattern: str = "*") -> DataFrame:
    """Read the ``path`` and ``content`` of each archive. Each file must fit in a task's memory."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(input_dir)
    )
    return files_df.select("path", "content")


def parse_files(files_df: DataFrame, parser: Parser, columns_ddl: str) -> DataFrame:
    """Parse plain or gzipped files into records, adding the file name as ``archive``.

    On a decompression failure, the file's last row has only ``archive`` and ``error`` set. Null
    content is treated as empty.
    """
    schema = StructType.fromDDL(f"archive string, {columns_ddl}, error string")
    archives_df = files_df.select(
        substring_index("path", "/", -1).alias("archive"), "content"
    )
    return archives_df.mapInArrow(
        partial(_parse_batches, parser=parser, schema=to_arrow_schema(schema)), schema
    )


def write_files(
    df: DataFrame, record: Column, output_dir: str, suffix: str, level: int = 1
) -> None:
    """Write each row's ``record`` as a separate gzip member to a new directory, one file per task.

    Uses Spark's text writer, so failed or retried tasks leave no partial output. The writer appends
    a line separator to every row, which here supplies the gzip member's trailing zero byte.
    """

    @arrow_udf(BinaryType())
    def compress(records: pa.Array) -> pa.Array:
        return pa.array(
            (_compress_unterminated_member(value.as_py(), level) for value in records),
            pa.binary(),
        )

    members_df = df.select(compress(record).cast("string"))
    members_df.write.text(output_dir, compression="none", lineSep="\0")
    for name in Location(df.sparkSession, output_dir).names():
        if name.endswith(".txt"):
            Location(df.sparkSession, f"{output_dir}/{name}").rename(
                name.removesuffix(".txt") + suffix
            )


def read_exactly(stream: BinaryIO, length: int) -> bytes | None:
    """Read exactly ``length`` bytes, or return None if the stream ends early.

    Reads in chunks so that a corrupt length cannot trigger an oversized allocation.
    """
    chunks = []
    while length and (chunk := stream.read(min(length, _BYTES_PER_BATCH))):
        chunks.append(chunk)
        length -= len(chunk)
    return None if length else b"".join(chunks)


def split_http(block: bytes) -> dict[str, bytes]:
    """Split a response into ``http_headers`` (including the blank line) and ``payload``.

    A non-HTTP block is returned entirely as payload. Unterminated headers give an empty payload.
    """
    header_end = 0
    if block.startswith(b"HTTP/"):
        for line in io.BytesIO(block):
            header_end += len(line)
            if line in (b"\r\n", b"\n"):
                break
    return {"http_headers": block[:header_end], "payload": block[header_end:]}


def _compress_unterminated_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member and strip the trailing zero byte.

    If the member does not end in a zero byte, an empty member is appended first to provide one.
    """
    member = gzip.compress(record, level, mtime=0)
    return (member if member[-1] == 0 else member + _EMPTY_MEMBER)[:-1]


def _parse_batches(
    batches: Iterable[pa.RecordBatch], parser: Parser, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for batch in batches:
        for name, content in zip(batch["archive"].to_pylist(), batch["content"]):
            for record in _iter_records(content, parser):
                records.append(record | {"archive": name})
                buffered_bytes += 1024 + len(record.get("payload") or b"")
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def _iter_records(content: pa.BinaryScalar, parser: Parser) -> Iterator[dict]:
    stream = io.BufferedReader(pa.BufferReader(content.as_buffer() or b""))
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        yield from parser(stream)
    except (gzip.BadGzipFile, EOFError, zlib.error):
        yield {"error": "damaged_compression"}
