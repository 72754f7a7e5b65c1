"""Tests that each pipeline stage takes effect and that edge-case inputs run end to end."""

from collections import Counter

import pytest
from pyspark.sql.functions import encode, length, sha2

import corpus_pipeline
from ledgerwright.llm import bpe, jobs
from ledgerwright.llm.vocabularies import read_ranks, resolve_vocabulary_path
from ledgerwright.sources.scratch import materialize
from tests.llm.corpora import corpus, generate_text, add_clashing_columns
from tests.support.comparison import rows

FOOTER = "A made-up footer that many pages share."
CLEAN_DOCS = {n: generate_text(n, 30 + 5 * n) for n in range(40)}
# Synthetic spam.
SPAM_DOCS = {
    100 + n: generate_text(100 + n, 30 + 5 * n).replace(" ", "$$$ ") for n in range(40)
}
INJECTED_DOCS = {
    200: CLEAN_DOCS[1],
    201: f"{generate_text(201, 80)}\n{FOOTER}",
    202: f"{generate_text(202, 80)}\n{FOOTER.upper()}",
    203: CLEAN_DOCS[39].replace(". ", ".\n"),
    204: generate_text(204, 30_000),
    None: generate_text(205, 80),
}
EMPTY_DOCS = {300: None, 301: ""}


def write_tables(spark, data_dir, texts, labels):
    doc_ids = [*texts, *list(texts)[:1]]
    sources = [("news", "web", None)[(doc_id or 0) % 3] for doc_id in doc_ids]
    docs = corpus(
        spark,
        [texts[doc_id] for doc_id in doc_ids],
        doc_ids,
        lang=[None] * len(doc_ids),
        source=sources,
    )
    docs = add_clashing_columns(docs.withColumn("n_chars", length("text").cast("long")))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input DataFrame followed by each stage's output."""
    labels = [(doc_id, 1) for doc_id in CLEAN_DOCS | EMPTY_DOCS] + [
        (doc_id, 0) for doc_id in list(SPAM_DOCS)[::2]
    ]
    texts = CLEAN_DOCS | SPAM_DOCS | INJECTED_DOCS | EMPTY_DOCS
    data_dir = write_tables(spark, tmp_path_factory.mktemp("corpus"), texts, labels)
    results = [jobs.read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    return results


def copies(docs):
    return Counter(doc_id for (doc_id,) in rows(docs, "doc_id"))


def test_each_filter_stage_drops_only_expected_documents(stages):
    dropped_ids = [
        set(copies(before) - copies(after))
        for before, after in zip(stages, stages[1:4])
    ]
    assert dropped_ids == [set(SPAM_DOCS), {200}, {0, 203}]
    assert all(docs.dtypes == stages[0].dtypes for docs in stages[:-1])


def test_removes_duplicate_line_and_recomputes_n_chars(stages):
    cleaned_by_id = {
        doc_id: values
        for doc_id, *values in rows(stages[2], "doc_id", "text", "n_chars")
    }
    assert cleaned_by_id[201][0] == INJECTED_DOCS[201]
    assert cleaned_by_id[202] == [generate_text(202, 80), len(generate_text(202, 80))]


def test_encodes_every_row_in_mix(stages):
    mixed_df, encoded_df = stages[-2:]
    assert set(copies(mixed_df).values()) == {1, 2}
    assert set(copies(mixed_df)) <= set(copies(stages[3])) - set(EMPTY_DOCS)
    decoded_df = bpe.decode(
        encoded_df, read_ranks(resolve_vocabulary_path(jobs.ENCODING_VOCABULARY))
    )
    assert rows(decoded_df, "doc_id", "decoded") == rows(
        mixed_df.select("doc_id", encode("text", "utf-8"))
    )


def test_final_stage_decoded_digests_match_input_text(stages):
    mixed_df, encoded_df = stages[-2:]
    assert rows(encoded_df, "doc_id", "decoded_sha256") == rows(
        mixed_df, "doc_id", sha2("text", 256)
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, {}, []))
    assert (result_df.columns, rows(result_df)) == (
        ["doc_id", "ids", "n_tokens", "decoded_sha256"],
        [],
    )
