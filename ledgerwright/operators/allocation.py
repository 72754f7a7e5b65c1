"""Allocation of service cost center expenses to receiving cost centers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, some

from ledgerwright.distributed.graphs import strongly_connected_components
from ledgerwright.distributed.joins import join_back
from ledgerwright.functions.lines import is_positive
from ledgerwright.functions.money import zero_if_null, sum_amount
from ledgerwright.ledger import Ledger
from ledgerwright.operators.cleaning import union_all
from ledgerwright.operators.reports import expense_lines
from ledgerwright.sources.scratch import materialize, release

_CYCLES_PER_CHECKPOINT = 5


def aggregate_valid_rules(ledger: Ledger) -> DataFrame:
    """Sum positive weights per sender and receiver, excluding self-loops and unknown centers."""
    centers = ledger.cost_centers.select("cost_center_key")
    return (
        ledger.allocation_rules.filter(col("weight") > 0)
        .filter(col("sender_key") != col("receiver_key"))
        .join(centers.toDF("sender_key"), "sender_key", "left_semi")
        .join(centers.toDF("receiver_key"), "receiver_key", "left_semi")
        .groupBy("sender_key", "receiver_key")
        .agg(F.sum("weight").alias("weight"))
    )


def cost_allocation(ledger: Ledger, cycles: int = 20) -> DataFrame:
    """Return each cost center's direct cost and its final cost after ``cycles`` allocation cycles.

    In each cycle, all senders simultaneously allocate their full balance in proportion to their
    weights. Cost still in a loop after the last cycle stays in place, so the total is preserved.
    """
    shares = materialize(_allocation_shares(ledger))
    direct_costs = materialize(
        expense_lines(ledger)
        .filter(is_positive())
        .groupBy("cost_center_key")
        .agg(sum_amount().alias("direct_cost"))
    )

    balances = direct_costs.select(
        "cost_center_key", col("direct_cost").cast("double").alias("cost")
    )
    checkpoints = []
    for cycle in range(1, cycles + 1):
        balances = (
            join_back(shares, balances, ["cost_center_key"])
            .groupBy(col("receiver_key").alias("cost_center_key"))
            .agg(F.sum(col("cost") * col("share")).alias("cost"))
        )
        if cycle % _CYCLES_PER_CHECKPOINT == 0:
            balances = materialize(balances)
            release(*checkpoints)
            checkpoints = [balances]

    center_totals = (
        union_all([direct_costs, balances, shares])
        .groupBy("cost_center_key")
        .agg(
            some(col("receiver_key") != col("cost_center_key")).alias("is_sender"),
            sum_amount("direct_cost").alias("direct_cost"),
            zero_if_null(F.sum("cost")).alias("final_cost"),
        )
    )
    center_codes = ledger.cost_centers.select("cost_center_key", "cost_center")
    return center_codes.join(center_totals, "cost_center_key").drop("cost_center_key")


def _allocation_shares(ledger: Ledger) -> DataFrame:
    """Return each receiver's ``share`` of a center's cost. Non-senders allocate to themselves."""
    rules = aggregate_valid_rules(ledger).withColumnRenamed(
        "sender_key", "cost_center_key"
    )
    senders = rules.groupBy("cost_center_key").agg(F.sum("weight").alias("all_weights"))
    allocated_shares = join_back(rules, senders, ["cost_center_key"]).select(
        "cost_center_key",
        "receiver_key",
        (col("weight") / col("all_weights")).alias("share"),
    )
    retained_shares = ledger.cost_centers.join(
        senders, "cost_center_key", "left_anti"
    ).select(
        "cost_center_key",
        col("cost_center_key").alias("receiver_key"),
        lit(1.0).alias("share"),
    )
    return allocated_shares.unionByName(retained_shares)


def allocation_loops(ledger: Ledger) -> DataFrame:
    """Find the cost centers involved in circular allocations.

    Each loop is identified by its lowest cost center code. It is ``closed`` if it has no outgoing
    rule, meaning that cost entering it never reaches a final receiver.
    """
    edges = materialize(
        aggregate_valid_rules(ledger).drop("weight").toDF("source", "target")
    )
    center_codes = ledger.cost_centers.select(
        col("cost_center_key").alias("node"), "cost_center"
    )
    members = materialize(
        strongly_connected_components(edges).join(center_codes, "node")
    )
    labels = members.select("node", "component").hint("merge")
    outgoing_edges = (
        edges.join(labels.toDF("source", "component"), "source")
        .join(labels.toDF("target", "component"), ["target", "component"], "left_anti")
        .select("component", "target")
    )
    loops = (
        union_all([members, outgoing_edges])
        .groupBy("component")
        .agg(
            F.min("cost_center").alias("loop_code"),
            count("node").alias("loop_size"),
            (count("target") == 0).alias("closed"),
        )
    )
    return join_back(members, loops, ["component"]).drop("node", "component")
