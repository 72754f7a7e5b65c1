"""Corpus jobs. Each job is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains ``documents.parquet`` (doc_id, text, lang, source, n_chars) and, for the
classifier, ``labels.parquet`` (doc_id, quality). Each job's output covers every document.
"""

from __future__ import annotations

import hashlib
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, sha2, size
from pyspark.sql.types import StringType

from ledgerwright.llm import bpe, mixing, quality_classifier
from ledgerwright.llm.boosting import TreeEnsemble
from ledgerwright.llm.jaccard_join import find_similar_documents
from ledgerwright.llm.line_dedup import remove_duplicate_lines
from ledgerwright.llm.quality_rules import apply_quality_rules
from ledgerwright.llm.token_counts import count_tokens
from ledgerwright.llm.vocabularies import read_ranks, resolve_vocabulary_path

ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
COUNTING_VOCABULARY = "byte_bpe_50k.json"

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_reference_sql(name: str) -> str:
    """Read the DuckDB SQL statement from ``sql/<name>.sql``."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Default to small Arrow batches, since encoding and decoding each hold one concurrently."""
    spark.conf.set(_BATCH_BYTES_CONF_KEY, spark.conf.get(_BATCH_BYTES_CONF_KEY, "16m"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every text, returning digests of the token IDs and the decoded bytes."""
    limit_arrow_batch_size(spark)
    ranks = read_ranks(resolve_vocabulary_path(ENCODING_VOCABULARY, tokenizer_dir))
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), ranks).withColumns(
        {"n_tokens": size("ids").cast("long"), "ids_sha256": _ids_sha256(col("ids"))}
    )
    return bpe.decode(encoded, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", sha2("decoded", 256).alias("decoded_sha256")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.9 on 3-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_similar_documents(docs, shingle_words=3, threshold=0.9)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than ``limit`` tokens."""
    vocabulary_path = resolve_vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir)
    counts = count_tokens(read_table(spark, data_dir, "documents"), vocabulary_path)
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose word set has Jaccard similarity >= 0.8 with that of an earlier line."""
    return remove_duplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return quality_classifier.score(docs, model).select(
        "doc_id",
        quality_classifier.is_held_out().alias("held_out"),
        "score",
        (col("score") >= quality_classifier.MIN_SCORE).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_training_mix(read_table(spark, data_dir, "documents"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cleaned text, its quality rule metrics, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return apply_quality_rules(docs).drop("text")


def train_quality_model(docs: DataFrame, labels: DataFrame) -> TreeEnsemble:
    """Train the quality classifier, excluding the held-out labels."""
    return quality_classifier.train(
        docs, labels.filter(~quality_classifier.is_held_out())
    )


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix 1.5 times the corpus size, with round-robin source weights of 3, 1 and 2."""
    return mixing.plan_mix(
        docs, mixing.round_robin_weights([3, 1, 2]), budget=1.5, max_copies=2
    )


def _ids_sha256(token_ids: Column) -> Column:
    @arrow_udf(StringType())
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        buffers = (row.values.to_numpy().astype("<u4") for row in id_lists)
        return pa.array(
            [hashlib.sha256(data).hexdigest() for data in buffers], pa.string()
        )

    return hash_token_ids(token_ids)
