"""Tests that run the corpus jobs against the sample tables."""

import hashlib
import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from ledgerwright.llm import jobs
from ledgerwright.llm.vocabularies import (
    SPLIT_PATTERN,
    read_ranks,
    resolve_vocabulary_path,
)
from tests.support.comparison import assert_same_table, rows, run_sql


def read_column_by_id(data_dir, table, column):
    columns = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(sorted(zip(columns["doc_id"], columns[column])))


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_by_id(sample_dir, "documents", "text")


def test_bpe_round_trip_digests_match_tiktoken(spark, sample_dir, texts):
    ranks = read_ranks(resolve_vocabulary_path(jobs.ENCODING_VOCABULARY))
    tokenizer = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = []
    for doc_id, text in texts.items():
        token_ids = tokenizer.encode_ordinary(text)
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode()
        expected.append(
            (
                doc_id,
                len(token_ids),
                *[hashlib.sha256(payload).hexdigest() for payload in payloads],
            )
        )
    assert rows(jobs.bpe_round_trip(spark, sample_dir)) == expected


def test_token_counts_match_huggingface_tokenizer(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path(jobs.COUNTING_VOCABULARY))
    )
    counts = {doc_id: len(tokenizer.encode(text).ids) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(texts[doc_id].encode()), n, n > 512)
        for doc_id, n in counts.items()
    ]
    assert rows(jobs.token_counts(spark, sample_dir)) == expected


def test_near_duplicate_components_match_reference_sql(spark, sample_dir):
    expected = run_sql(jobs.read_reference_sql("near_duplicate_components"), sample_dir)
    assert_same_table(
        jobs.near_duplicate_components(spark, sample_dir).toArrow(), expected
    )


def test_quality_rules_match_reference_sql_and_agree_with_labels(spark, sample_dir):
    expected = run_sql(jobs.read_reference_sql("base_quality_figures"), sample_dir)
    actual = jobs.quality_rule_verdicts(spark, sample_dir).toArrow()
    assert_same_table(actual.select(expected.column_names), expected)

    labels = read_column_by_id(sample_dir, "labels", "quality")
    eval_rows = [
        row
        for row in actual.to_pylist()
        if row["doc_id"] in labels and not row["base_failed"]
    ]
    confusion_matrix = Counter(
        (labels[row["doc_id"]], row["kept"]) for row in eval_rows
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_classifier_is_accurate_on_holdout_without_label_leakage(
    spark, large_dir, tmp_path
):
    labels = read_column_by_id(large_dir, "labels", "quality")
    scored_rows = rows(jobs.quality_scores(spark, large_dir))
    assert all(
        is_holdout == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, is_holdout, _, _ in scored_rows
    )
    holdout_predictions = {
        doc_id: predicted
        for doc_id, is_holdout, _, predicted in scored_rows
        if is_holdout and doc_id in labels
    }
    for label in (0, 1):
        correct = [
            predicted == label
            for doc_id, predicted in holdout_predictions.items()
            if labels[doc_id] == label
        ]
        assert sum(correct) > 0.95 * len(correct)

    flipped_labels = [
        (doc_id, 1 - label if doc_id in holdout_predictions else label)
        for doc_id, label in labels.items()
    ]
    spark.createDataFrame(flipped_labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{large_dir}/documents.parquet")
    assert rows(jobs.quality_scores(spark, str(tmp_path))) == scored_rows
