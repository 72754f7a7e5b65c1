"""Connected and strongly connected components of graphs given as ``source``, ``target`` edges.

Neither algorithm traverses paths one hop at a time: a chain or cycle of a million nodes takes at
most about twenty iterations. Each iteration is materialized to truncate lineage and survive
executor loss, then released once no later iteration needs it.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from ledgerwright.distributed import graph_tasks
from ledgerwright.distributed.joins import join_back
from ledgerwright.operators.cleaning import union_all
from ledgerwright.session import run_concurrently
from ledgerwright.sources.scratch import materialize, release

# Stop pruning once an iteration retains at least this fraction of the edges, as on a long chain.
_PRUNING_STALL_RATIO = 0.95


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by a representative node.

    Each iteration finds components within each batch of edges. A node that appears in several
    batches produces edges between its local components for the next iteration. Sorting co-locates
    a node's edges without sending all edges of a high-degree node to one task, so the graph
    shrinks by a steady factor.
    """
    schema = _label_schema(edges)
    edges = materialize(edges)
    label_history = []
    for seed in count():
        batch_labels = materialize(
            edges.unionByName(_reverse_edges(edges))
            .orderBy("source", "target")
            .mapInPandas(partial(graph_tasks.merge_batches, seed=seed), schema)
        )
        release(edges)
        labels = batch_labels.groupBy("node").agg(F.min("component").alias("component"))
        label_history.append(labels)
        edges = materialize(
            join_back(
                batch_labels.withColumnRenamed("component", "source"), labels, ["node"]
            )
            .select("source", col("component").alias("target"))
            .where(col("source") != col("target"))
            .distinct()
        )
        if edges.isEmpty():
            break

    labels = label_history.pop()
    for earlier_labels in reversed(label_history):
        component_mapping = labels.toDF("component", "merged")
        labels = join_back(
            earlier_labels, component_mapping, ["component"], "left"
        ).select("node", coalesce("merged", "component").alias("component"))
    return labels


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a multi-node cycle, with a representative node as its ``component``.

    Alternates between pruning dead ends and splitting the graph by label propagation until no
    edges remain.
    """
    components = [edges.sparkSession.createDataFrame([], _label_schema(edges))]
    edges = _prune_edges(edges)
    for seed in count():
        if edges.isEmpty():
            break
        resolved, remaining = _split_by_reachability(edges, seed)
        components.append(resolved)
        edges, previous_edges = _prune_edges(remaining), edges
        release(previous_edges)

    labels = materialize(union_all(components))
    cyclic_components = labels.groupBy("component").count().where(col("count") > 1)
    return join_back(
        labels, _with_shuffle_hint(cyclic_components), ["component"], "left_semi"
    )


def _split_by_reachability(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return the resolved strongly connected components and the edges that may belong to others.

    All nodes in a component share the same ancestors and descendants. If a node's minimum ancestor
    and minimum descendant under a random ordering are equal, it belongs to that node's component.
    """
    ancestors, descendants = run_concurrently(
        edges.sparkSession,
        [
            partial(_propagate_min_labels, graph, seed)
            for graph in (edges, _reverse_edges(edges))
        ],
    )
    reachability = materialize(
        ancestors.select("node", col("label").alias("ancestor")).join(
            _with_shuffle_hint(descendants).select(
                "node", col("label").alias("descendant")
            ),
            "node",
        )
    )
    release(ancestors, descendants)
    is_resolved = col("ancestor") == col("descendant")
    unresolved = _with_shuffle_hint(reachability.where(~is_resolved))
    remaining = edges.join(
        unresolved.withColumnRenamed("node", "source"), "source"
    ).join(
        unresolved.withColumnRenamed("node", "target"),
        ["target", "ancestor", "descendant"],
    )
    resolved = reachability.where(is_resolved).select(
        "node", col("ancestor").alias("component")
    )
    return resolved, remaining.select("source", "target")


def _propagate_min_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Set each node's ``label`` to the minimum, by seeded hash, of itself and its ancestors.

    Labels propagate along the edges and along two shortcuts that speed up long paths: from the
    current label node, and from a ``far`` ancestor whose distance doubles with each iteration
    (pointer jumping).
    """
    labels = materialize(
        edges.union(edges.select("source", "source"))
        .groupBy(col("target").alias("node"))
        .agg(max_by("source", col("source") != col("target")).alias("far"))
        .withColumn("label", col("node"))
    )
    rank = struct(xxhash64("label", lit(seed)), "label")
    while True:
        paths = union_all(
            [
                edges,
                labels.select("label", "node").toDF("source", "target"),
                labels.select("far", "node", lit(True)).toDF(
                    "source", "target", "is_far"
                ),
            ]
        )
        messages = paths.join(
            _with_shuffle_hint(labels).withColumnRenamed("node", "source"), "source"
        ).select(
            col("target").alias("node"),
            "label",
            when(col("is_far"), col("far")).alias("far"),
        )
        current_labels = labels.select("node", "label", col("label").alias("before"))
        updated_labels = materialize(
            union_all([current_labels, messages])
            .groupBy("node")
            .agg(
                min_by("label", rank).alias("label"),
                F.max("far").alias("far"),
                F.max("before").alias("before"),
            )
        )
        release(labels)
        labels = updated_labels
        if labels.where(col("label") != col("before")).isEmpty():
            return labels


def _prune_edges(edges: DataFrame) -> DataFrame:
    """Repeatedly drop dead ends until progress stalls, and return the materialized edges."""
    edges = materialize(_drop_dead_ends(edges))
    previous_count = math.inf
    while 0 < (edge_count := edges.count()) < previous_count * _PRUNING_STALL_RATIO:
        edges, previous_edges, previous_count = (
            materialize(_drop_dead_ends(edges)),
            edges,
            edge_count,
        )
        release(previous_edges)
    return edges


def _drop_dead_ends(edges: DataFrame) -> DataFrame:
    """Drop edges whose source has no incoming edges or whose target has no outgoing edges."""
    for endpoint in ("source", "target"):
        valid_nodes = _with_shuffle_hint(
            _reverse_edges(edges).select(endpoint).distinct()
        )
        edges = join_back(edges, valid_nodes, [endpoint], "left_semi")
    return edges


def _with_shuffle_hint(nodes: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to prevent a broadcast.

    Materialized node ids are small enough to be broadcast even for a large graph, which would
    send them through the driver on every iteration.
    """
    return nodes.hint("merge")


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(col("target").alias("source"), col("source").alias("target"))


def _label_schema(edges: DataFrame) -> str:
    node_type = dict(edges.dtypes)["source"]
    return f"node {node_type}, component {node_type}"
