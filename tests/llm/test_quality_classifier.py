"""Tests that boosted trees learn and the classifier depends only on texts and training labels."""

import numpy as np
import pyarrow as pa
import pytest

from ledgerwright.llm import quality_classifier
from ledgerwright.llm.boosting import BoostingParams, fit_forest
from ledgerwright.llm.quality_classifier import filter_by_score, score, train
from ledgerwright.llm.text_statistics import FEATURE_NAMES, text_statistics
from tests.llm.corpora import (
    ODD_TEXTS,
    assert_clashing_columns_preserved,
    corpus,
    generate_text,
    add_clashing_columns,
)
from tests.support.comparison import rows

LABELS_SCHEMA = "doc_id long, quality int"


def text_of(number):
    """Generate clean text for even numbers and synthetic spam for odd numbers."""
    text = generate_text(number, 20 + number % 50)
    return text.replace(" ", "$$$ ") if number % 2 else text


def predict_probability(forest, row):
    margin = forest.bias
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        margin += leaves[node - len(features)]
    return 1 / (1 + np.exp(-margin))


def test_forest_learns_interaction_and_vectorized_predictions_match_scalar():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((features[:, 0] > 0.3) != (features[:, 2] > -0.2)).astype(int)
    forest = fit_forest(features[:3000], labels[:3000], BoostingParams(trees=30))
    probabilities = forest.predict(features[3000:])
    assert np.mean((probabilities > 0.5) == labels[3000:]) > 0.97
    assert probabilities[:40] == pytest.approx(
        [predict_probability(forest, row) for row in features[3000:3040]]
    )


def test_text_statistics_for_short_text():
    features = text_statistics(pa.array([b"", b"To be, to BE.\n\n#1\n#1"]))
    stats = dict(zip(FEATURE_NAMES, features[1]))
    assert np.isfinite(features).all()
    assert (stats["n_words"], stats["longest_word_bytes"], stats["words_per_line"]) == (
        6,
        3,
        2,
    )
    ratio_names = [
        "upper_case",
        "symbol",
        "distinct_word",
        "finished_line",
        "distinct_line",
    ]
    assert [stats[f"{name}_share"] for name in ratio_names] == pytest.approx(
        [3 / 21, 2 / 21, 4 / 6, 1 / 3, 2 / 3]
    )


def test_model_trained_on_capped_sample_of_dirty_labels_classifies_unseen_texts(
    spark, monkeypatch
):
    sample_sizes = []
    monkeypatch.setattr(
        quality_classifier,
        "fit_forest",
        lambda x, *args: sample_sizes.append(len(x)) or fit_forest(x, *args),
    )
    docs = corpus(
        spark, [*map(text_of, range(300)), text_of(4), None], [*range(300), 4, None]
    )
    label_rows = [(n, 1 - n % 2) for n in range(200)] * 2 + [
        (None, 1),
        (250, None),
        (251, 7),
        (999, 0),
    ]
    labels_df = add_clashing_columns(spark.createDataFrame(label_rows, LABELS_SCHEMA))
    model = train(add_clashing_columns(docs), labels_df, max_examples=80)
    retrained_model = train(
        docs.repartition(7), labels_df.repartition(2), max_examples=80
    )
    assert sample_sizes == [80, 80]
    assert np.array_equal(model.leaves, retrained_model.leaves)

    accepted_df = filter_by_score(add_clashing_columns(docs.dropna()), model)
    assert rows(accepted_df, "doc_id") == sorted((n,) for n in [*range(0, 300, 2), 4])
    assert_clashing_columns_preserved(accepted_df)
    edge_case_scores = dict(
        rows(
            score(corpus(spark, [*ODD_TEXTS, generate_text(1, 300_000)]), model),
            "doc_id",
            "score",
        )
    )
    assert edge_case_scores[0] == edge_case_scores[1] and all(
        0 < value < 1 for value in edge_case_scores.values()
    )


@pytest.mark.parametrize("texts", [[], ["unlabelled"]])
def test_scores_default_to_half_without_training_examples(spark, texts):
    docs = corpus(spark, texts)
    model = train(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert rows(score(docs, model), "score") == [(0.5,)] * len(texts)
