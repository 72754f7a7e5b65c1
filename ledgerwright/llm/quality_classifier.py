"""Document quality classifier using boosted trees trained only on text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from ledgerwright.llm.arrays import to_list_array
from ledgerwright.llm.boosting import BoostingParams, TreeEnsemble, fit_forest
from ledgerwright.llm.columns import utf8_text
from ledgerwright.llm.text_statistics import FEATURE_NAMES, text_statistics
from ledgerwright.sources.scratch import materialize, scratch_scope

MIN_SCORE = 0.3


def is_held_out() -> Column:
    """Return whether a row is in the 20% of ids held out for evaluation. False for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def train(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 50_000,
    params: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Train a classifier on the 0/1 column ``label`` of ``labels``, joined to docs on ``doc_id``.

    The trees are fitted in a single process on the features of at most ``max_examples`` documents.
    These are sampled by id hash, so the same inputs always produce the same model. Examples are
    deduplicated by id, keeping the minimum label and one of the texts. Null ids and labels other
    than 0 or 1 are ignored. With no training examples, the model scores every text 0.5.
    """
    with scratch_scope():
        labelled = materialize(
            labels.select("doc_id", col(label).cast("int").alias("label"))
            .filter(col("label").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min("label").alias("label"))
            .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        examples = (
            docs.select("doc_id", "text")
            .join(broadcast(_sample_by_hash(labelled, max_examples)), "doc_id")
            .select("doc_id", "label", _statistics(utf8_text()).alias("statistics"))
            .groupBy("doc_id", "label")
            .agg(F.min("statistics").alias("statistics"))
            .toArrow()
            .sort_by("doc_id")
        )
    features = (
        examples["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return fit_forest(features, examples["label"].to_numpy(), params)


def score(docs: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add a ``score`` column with the predicted probability of label 1, keeping duplicate rows.

    Null text is scored as an empty string. No shuffle is required.
    """
    return docs.withColumn("score", _score(model))


def filter_by_score(
    docs: DataFrame, model: TreeEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose text scores at least ``min_score``, unchanged."""
    return docs.filter(_score(model) >= min_score)


def _score(model: TreeEnsemble) -> Column:
    @arrow_udf(DoubleType())
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(text_statistics(texts)))

    return predict(utf8_text())


def _statistics(text: Column) -> Column:
    @arrow_udf(ArrayType(FloatType()))
    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            text_statistics(texts).ravel(), np.full(len(texts), len(FEATURE_NAMES))
        )

    return extract_features(text)


def _sample_by_hash(labelled: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the lowest id hashes. Pre-filtering keeps tasks small."""
    normalized_hash = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53
    prefilter_fraction = (2 * limit + 100) / max(labelled.count(), 1)
    return (
        labelled.filter(normalized_hash < prefilter_fraction)
        .orderBy(normalized_hash, "doc_id")
        .limit(limit)
    )
