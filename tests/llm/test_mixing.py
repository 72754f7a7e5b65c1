"""Tests that source mixing meets its targets, samples without bias and is deterministic."""

import random
from collections import Counter

import pytest

from ledgerwright.llm.mixing import (
    apply_mix,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    corpus,
    add_clashing_columns,
)
from tests.support.comparison import rows


def allocate_capped_budget(sizes, weights, budget):
    """Allocate by weight, capping each source at twice its size and redistributing the excess."""
    targets = {}
    while remaining := [source for source in sizes if source not in targets]:
        budget_per_weight = (
            budget * sum(sizes.values()) - sum(targets.values())
        ) / sum(weights[s] for s in remaining)
        capped = {
            s: 2 * sizes[s]
            for s in remaining
            if budget_per_weight * weights[s] > 2 * sizes[s]
        }
        targets |= capped or {s: budget_per_weight * weights[s] for s in remaining}
    return targets


def test_sources_meet_targets_regardless_of_partitioning(spark, many_partitions):
    rng = random.Random(1)
    doc_counts = {"B": 2400, "a": 900, "a2": 60, "empty": 3, "é": 500, None: 1500}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    doc_sizes = [0 if source == "empty" else rng.choice([3, 40]) for source in sources]
    docs = corpus(spark, ["w " * size for size in doc_sizes], source=sources)
    plan_df = plan_mix(docs, round_robin_weights([3, 1, 2]), budget=1.5, fan_in=16)
    plan_rows = sorted(plan_df.collect())

    source_sizes, sampled_sizes = Counter(), Counter()
    for row in plan_rows:
        source_sizes[row.source] += doc_sizes[row.doc_id]
        sampled_sizes[row.source] += row.taken
    targets = allocate_capped_budget(
        source_sizes, dict(zip(doc_counts, [3, 1, 2] * 2)), 1.5
    )
    assert [row.size for row in plan_rows] == doc_sizes
    for row in plan_rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row.size
        assert abs(row.copies - row.target / max(row.source_size, 1)) < 1
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 20 for source in doc_counts
    )

    # Small and large documents are equally likely to be sampled for an extra copy.
    for size in (3, 40):
        copy_counts = [
            row.copies for row in plan_rows if (row.source, row.size) == ("B", size)
        ]
        assert sum(copy_counts) / len(copy_counts) == pytest.approx(
            targets["B"] / source_sizes["B"], abs=0.05
        )
    repartitioned_plan_df = plan_mix(
        docs.repartition(5), round_robin_weights([3, 1, 2]), budget=1.5, fan_in=16
    )
    assert sorted(repartitioned_plan_df.collect()) == plan_rows


def test_edge_case_rows_are_replicated_as_planned(spark):
    texts = ["a b", "a b", None, "", "c " * 100_000, "d", "unweighted"]
    sources = ["x", "x", "x", "x", "x", None, "y"]
    docs = add_clashing_columns(
        corpus(spark, texts, [1, 1, 2, 3, None, 4, 5], source=sources)
    )
    plan_df = plan_mix(
        docs, weights_by_name({"x": 1, None: 0.5}), budget=10, max_copies=3
    )
    assert rows(plan_df, "doc_id", "size", "copies") == [
        (None, 100_000, 3),
        (1, 4, 3),
        (2, 0, 0),
        (3, 0, 0),
        (4, 1, 3),
        (5, 1, 0),
    ]
    mixed_df = apply_mix(docs, plan_df)
    assert mixed_df.columns == docs.columns
    assert Counter(doc_id for (doc_id,) in rows(mixed_df, "doc_id")) == {
        None: 3,
        1: 6,
        4: 3,
    }
    assert_clashing_columns_preserved(mixed_df)


def test_empty_input_returns_empty_mix(spark):
    docs = corpus(spark, [], source=[])
    assert rows(apply_mix(docs, plan_mix(docs, round_robin_weights([1])))) == []
