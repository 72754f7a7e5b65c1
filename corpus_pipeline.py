"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents into a training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves its input columns, including any extra ones. All stages
accept empty input. This module is part of ``ledgerwright.llm``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from ledgerwright.llm import bpe, jobs, mixing, quality_classifier
from ledgerwright.llm.jaccard_join import drop_near_duplicates
from ledgerwright.llm.line_dedup import drop_duplicate_lines
from ledgerwright.llm.vocabularies import read_ranks, resolve_vocabulary_path
from ledgerwright.session import build_session
from ledgerwright.sources.scratch import materialize, release


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table in ``sf_dir``.

    Null text is scored as empty text, and duplicate rows get the same score. If there are no
    labels, all rows are kept.
    """
    model = jobs.train_quality_model(docs, jobs.read_table(spark, sf_dir, "labels"))
    return quality_classifier.filter_by_score(docs, model)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents with no lines left, and recompute ``n_chars``.

    The first occurrence of each line is kept. Null and empty texts are unchanged, and duplicate
    rows get the same result.
    """
    return drop_duplicate_lines(docs).withColumn("n_chars", length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each cluster of near-duplicate documents.

    Documents match when their five-word shingles have a Jaccard similarity of at least 0.8.
    Duplicate rows are kept once. Null and empty texts never match other documents and are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice so that the sources reach their target weights.

    Null is treated as its own source, duplicate rows are sampled together, and texts with no words
    are dropped.
    """
    return mixing.apply_mix(docs, jobs.plan_training_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids`` and ``n_tokens`` for each row. Null text has no tokens.

    ``decoded_sha256`` is the digest of the bytes produced by decoding the ids.
    """
    jobs.limit_arrow_batch_size(spark)
    ranks = read_ranks(resolve_vocabulary_path(jobs.ENCODING_VOCABULARY))
    encoded = bpe.encode(docs, ranks).withColumn("tokens", col("ids"))
    return bpe.decode(encoded, ranks).select(
        "doc_id",
        col("tokens").alias("ids"),
        size("tokens").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        docs, previous_docs = materialize(stage(spark, docs, sf_dir)), docs
        if stage_index:
            release(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the token ids, as Parquet")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output_dir)
