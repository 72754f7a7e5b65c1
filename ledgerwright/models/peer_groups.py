"""Cluster cost centers into peer groups with a similar expense mix."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, lit, row_number, sqrt

from ledgerwright.functions.lines import EXPENSE, is_positive, has_account_type
from ledgerwright.functions.money import sum_amount
from ledgerwright.ledger import Ledger
from ledgerwright.operators.reports import expense_lines
from ledgerwright.sources.scratch import materialize

_SEED = 1
_MAX_ITERATIONS = 50


def expense_profiles(ledger: Ledger) -> DataFrame:
    """Return each cost center's ``total_expense`` and one share column per statement line item."""
    # Safe to collect: the result is bounded by the chart of accounts.
    expense_accounts = ledger.accounts.filter(has_account_type(EXPENSE))
    labels = (
        expense_accounts.select("fs_line_item")
        .distinct()
        .orderBy("fs_line_item")
        .collect()
    )
    total = sum_amount("amount")
    shares = [
        sum_amount("amount", where=col("fs_line_item").eqNullSafe(label)).cast("double")
        / total
        for (label,) in labels
    ]
    return (
        expense_lines(ledger)
        .filter(is_positive())
        .groupBy("cost_center_key", "fs_line_item")
        .agg(sum_amount().alias("amount"))
        .groupBy("cost_center_key")
        .agg(
            total.alias("total_expense"),
            *[share.alias(f"share_{index}") for index, share in enumerate(shares)],
        )
        .join(
            ledger.cost_centers.select("cost_center_key", "cost_center"),
            "cost_center_key",
        )
    )


def cost_center_clusters(ledger: Ledger, n_clusters: int = 8) -> DataFrame:
    """Return each cost center's k-means cluster and its ``distance`` from the centroid.

    Clusters are numbered in order of their lowest cost center code.
    """
    profiles = materialize(expense_profiles(ledger).sortWithinPartitions("cost_center"))
    share_cols = [name for name in profiles.columns if name.startswith("share_")]
    if profiles.isEmpty():
        clustered = profiles.withColumn("group", lit(0))
    else:
        features = profiles.withColumn("features", array_to_vector(array(*share_cols)))
        k_means = KMeans(
            k=n_clusters, seed=_SEED, maxIter=_MAX_ITERATIONS, predictionCol="group"
        )
        clustered = k_means.fit(features).transform(features)

    # Small enough to broadcast: one row per cluster.
    centroids = broadcast(
        clustered.groupBy("group")
        .agg(
            F.min("cost_center").alias("lowest_code"),
            *[avg(name).alias(f"mean_{name}") for name in share_cols],
        )
        .withColumn("cluster_no", row_number().over(Window.orderBy("lowest_code")))
    )
    squared_diffs = [(col(name) - col(f"mean_{name}")) ** 2 for name in share_cols]
    distance = sqrt(reduce(add, squared_diffs, lit(0.0)))
    return clustered.join(centroids, "group").select(
        "cost_center", "total_expense", "cluster_no", distance.alias("distance")
    )
