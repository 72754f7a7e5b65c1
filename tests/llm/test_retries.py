"""Tests that retrying partially completed tasks neither drops nor duplicates documents."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import format_string, length

from ledgerwright.llm import arc, archive_files
from ledgerwright.llm.line_dedup import remove_duplicate_lines
from ledgerwright.llm.token_counts import count_tokens
from ledgerwright.llm.vocabularies import resolve_vocabulary_path
from tests.llm.corpora import corpus, generate_text
from tests.support.comparison import rows

TEXTS = [
    f"{generate_text(n, 40)}\n{generate_text(n % 7, 20)} copy{n}" for n in range(90)
]


@pytest.fixture
def flaky_docs(spark, configure):
    """Return documents whose tasks emit their rows and then fail on the first attempt.

    Retries succeed but emit the batches in reverse order.
    """
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})

    def fail_once(batches):
        if TaskContext.get().attemptNumber():
            yield from reversed(list(batches))
        else:
            yield from batches
            raise OSError("made-up outage")

    return corpus(spark, TEXTS).mapInArrow(fail_once, "doc_id long, text string")


def test_token_counts_are_unchanged_after_retry(spark, flaky_docs):
    vocabulary_path = resolve_vocabulary_path("byte_bpe_50k.tiktoken")
    expected = rows(count_tokens(corpus(spark, TEXTS), vocabulary_path))
    assert rows(count_tokens(flaky_docs, vocabulary_path, block_bytes=1000)) == expected


def test_line_dedup_is_unchanged_after_retry(flaky_docs):
    result_df = remove_duplicate_lines(flaky_docs)
    assert rows(result_df, "doc_id", "n_removed") == [
        (n, int(n >= 7)) for n in range(len(TEXTS))
    ]


def test_archive_contains_each_record_exactly_once_after_retry(
    spark, flaky_docs, tmp_path
):
    record_template = "ftp://a.example/%d 0.0.0.0 20000101000000 text/plain %d\n%s\n"
    record_col = format_string(record_template, "doc_id", length("text"), "text").cast(
        "binary"
    )
    archive_files.write_files(flaky_docs, record_col, f"{tmp_path}/out", ".arc.gz")
    records_df = arc.read_records(archive_files.read_files(spark, f"{tmp_path}/out"))
    assert rows(records_df, "payload") == sorted((text.encode(),) for text in TEXTS)
