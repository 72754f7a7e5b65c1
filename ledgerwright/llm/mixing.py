"""Mix sources to target weights using pivotal sampling (dependent rounding).

If a source's target is 1.3 times its size, every document gets one copy plus a second with
probability 0.3. Independent sampling would miss the target by many documents. Instead, documents
are paired and size-weighted probability mass is transferred between them, randomly and without
bias, until one reaches probability 0 or 1. This preserves each source's expected word count, and
only its last undecided document is rounded.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from ledgerwright.distributed import ordered
from ledgerwright.distributed.joins import join_back
from ledgerwright.llm import columns
from ledgerwright.operators.cleaning import union_all
from ledgerwright.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightAssigner = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightAssigner:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    cases = [
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(default)))


def round_robin_weights(weights: Sequence[float]) -> WeightAssigner:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        order_by = [col("source").isNull(), "source"]
        numbered = ordered.with_window_measures(
            sources, [], order_by, turn=ordered.row_number()
        )
        weight = lit([float(weight) for weight in weights])[
            (col("turn") - 1) % len(weights)
        ]
        return numbered.withColumn("weight", weight).drop("turn")

    return assign_weights


def plan_mix(
    docs: DataFrame,
    assign_weights: WeightAssigner,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 128,
) -> DataFrame:
    """Compute the number of copies of each document to include in the mix.

    Sizes are word counts. A total of ``budget`` times the corpus size is allocated to sources by
    weight. Each target is capped at ``max_copies`` times the source size, and the excess is
    redistributed to the other sources. The output columns are ``doc_id``, ``size``,
    ``source_size``, ``target``, ``taken``, ``source`` and ``copies``. Each source's sampled word
    count is within half a document of its target.

    Rows with the same ``source`` and ``doc_id`` count as one document with their sizes summed, and
    null is treated as a regular source. Documents with no words and sources without a positive
    weight get zero copies. The result depends on the rows, ``seed`` and ``fan_in``, but not on
    partitioning. Each node of the reduction tree processes about ``fan_in`` documents, regardless
    of source size.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    doc_sizes = materialize(
        docs.groupBy("source", "doc_id").agg(
            F.sum(columns.word_count(columns.text_or_empty())).alias("size")
        )
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), ceil(F.count("*") / fan_in).alias("leaves")
    )
    targets = materialize(
        _with_targets(assign_weights(materialize(sources)), budget, max_copies)
    )
    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    candidates = join_back(doc_sizes, targets, ["source"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "source",
        floor(rate).alias("copies"),
        (rate - floor(rate)).alias("chance"),
        pmod(_sampling_hash(seed, -1), "leaves").alias("node"),
    )
    max_leaves = targets.agg(F.max("leaves")).first()[0] or 1
    copies = (col("copies") + F.round("chance")).cast("int")
    return _tree_sample(candidates, max_leaves, fan_in, seed).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        "source",
        copies.alias("copies"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row, unchanged, by the number of copies ``plan_mix`` assigned its document."""
    temp_col = columns.temp_column_name(docs)
    join_key = struct("source", "doc_id")
    plan_entry = struct(join_key.alias("key"), "copies").alias(temp_col)
    selected = plan.filter(col("copies") > 0).select(plan_entry)
    copy_number = explode(sequence(lit(1), col(temp_col).copies))
    return (
        docs.join(selected, join_key == col(temp_col).key)
        .withColumn(temp_col, copy_number)
        .drop(temp_col)
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate the budget by weight (water-filling) without iterating over capped sources.

    Sources reach their cap in order of capacity per unit of weight. For each source, assuming all
    earlier ones are capped gives a candidate allocation per unit of weight for the rest. The
    largest candidate is the correct allocation.
    """
    weight = col("weight")
    capacity = col("source_size") * max_copies
    sources = materialize(
        sources.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum(_to_decimal(weight))
    ).first()
    running_totals = ordered.with_window_measures(
        sources.filter(weight > 0),
        [],
        [capacity / weight, "source"],
        room_so_far=ordered.running_sum(capacity),
        weight_so_far=ordered.running_sum(_to_decimal(weight)),
    )
    remaining_words = lit(total_words) * budget - (col("room_so_far") - capacity)
    remaining_weight = (lit(total_weight) - col("weight_so_far")).cast(
        "double"
    ) + weight
    words_per_weight = (
        running_totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    return sources.withColumn(
        "target", least(capacity.cast("double"), weight * words_per_weight)
    )


def _to_decimal(weight: Column) -> Column:
    """Cast to decimal so that sums are order-independent and exactly reproducible."""
    return weight.cast("decimal(27,15)")


def _tree_sample(
    candidates: DataFrame, num_nodes: int, fan_in: int, seed: int
) -> DataFrame:
    """Run pivotal sampling per leaf, then on undecided documents at each level up to the root."""
    decided = []
    is_undecided = (col("chance") > 0) & (col("chance") < 1)
    for level in count():
        with_draws = candidates.withColumn(
            "luck", shiftrightunsigned(_sampling_hash(seed, level), 11) / 2**53
        )
        sampled = materialize(
            with_draws.groupBy("source", "node").applyInArrow(
                _pivotal_sample, with_draws.schema
            )
        )
        if num_nodes == 1:
            return union_all([*decided, sampled])
        decided.append(sampled.filter(~is_undecided))
        candidates = sampled.filter(is_undecided).withColumn(
            "node", floor(col("node") / fan_in)
        )
        num_nodes = -(-num_nodes // fan_in)


def _sampling_hash(seed: int, level: int) -> Column:
    return xxhash64(lit(seed), lit(level), "source", "doc_id")


def _pivotal_sample(node: pa.Table) -> pa.Table:
    """Round all but at most one inclusion probability to 0 or 1.

    Documents are processed largest first, so that the one left undecided is small.
    """
    node = node.sort_by([("size", "descending"), ("luck", "ascending")])
    sizes, probs, draws = (
        node[name].to_pylist() for name in ("size", "chance", "luck")
    )
    pivot = None
    for current in range(node.num_rows):
        if not 0 < probs[current] < 1:
            continue
        if pivot is not None:
            pivot_mass = probs[pivot] * sizes[pivot]
            total_mass = probs[current] * sizes[current]
            total_mass += pivot_mass
            max_mass = min(total_mass, sizes[pivot])
            min_mass = max(total_mass - sizes[current], 0)
            pivot_gains = draws[current] * (max_mass - min_mass) < pivot_mass - min_mass
            recipient, donor = (pivot, current) if pivot_gains else (current, pivot)
            probs[recipient] = min(total_mass / sizes[recipient], 1.0)
            probs[donor] = max((total_mass - sizes[recipient]) / sizes[donor], 0.0)
        pivot = next((i for i in (current, pivot) if 0 < probs[i] < 1), None)
    col_index = node.schema.get_field_index("chance")
    return node.set_column(
        col_index, node.field(col_index), pa.array(probs, pa.float64())
    )
