"""Apply the change data capture (CDC) feed to the cost center dimension.

A change of type U upserts all four attributes and one of type D closes the center; other types are
ignored. Timestamp ties are broken by the highest change id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, when

from ledgerwright.distributed.joins import first_per_key
from ledgerwright.distributed.ordered import (
    next_non_null,
    with_window_measures,
    previous_non_null,
    row_number,
    running_sum,
)
from ledgerwright.functions.money import zero_if_null
from ledgerwright.operators.cleaning import union_all
from ledgerwright.tables import COST_CENTERS, Table

UPDATE = "U"
CLOSE = "D"

COST_CENTER_HISTORY = Table(
    "cost_center_history",
    {
        "cost_center": "string",
        "version_no": "int",
        **dict.fromkeys(COST_CENTERS.attributes, "string"),
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    },
)


def is_update() -> Column:
    return col("change_type") == UPDATE


def _filter_valid_changes(changes: DataFrame) -> DataFrame:
    return changes.filter(col("change_type").isin(UPDATE, CLOSE))


def merge_cost_center_changes(centers: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the latest change per code into the dimension, adding each member's ``outcome``.

    Existing centers keep their surrogate keys, and new keys continue from the current maximum.
    A closed center keeps its row, because postings reference it.
    """
    latest_changes = first_per_key(
        _filter_valid_changes(changes),
        ["cost_center"],
        desc("changed_at"),
        desc("change_id"),
    ).select(
        "cost_center", "change_type", struct(*COST_CENTERS.attributes).alias("changed")
    )

    outcome = (
        when(is_update(), "updated").when(~is_update(), "closed").otherwise("kept")
    )
    existing = centers.join(latest_changes, "cost_center", "left").select(
        "cost_center",
        "cost_center_key",
        *[
            when(is_update(), col("changed")[name]).otherwise(col(name)).alias(name)
            for name in COST_CENTERS.attributes
        ],
        outcome.alias("outcome"),
    )

    new_centers = latest_changes.filter(is_update()).join(
        centers, "cost_center", "left_anti"
    )
    max_key = centers.agg(zero_if_null(F.max("cost_center_key"))).scalar()
    inserted = with_window_measures(
        new_centers, [], ["cost_center"], number=row_number()
    ).select(
        "cost_center",
        (max_key + col("number")).alias("cost_center_key"),
        "changed.*",
        lit("inserted").alias("outcome"),
    )
    return existing.unionByName(inserted)


def cost_center_history(centers: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of every cost center, with an exclusive ``valid_to``.

    The dimension supplies the initial version, whose ``valid_from`` is null. No-op changes do not
    create a version.
    """
    attributes = struct(*COST_CENTERS.attributes)
    deduplicated_changes = first_per_key(
        _filter_valid_changes(changes), ["cost_center", "changed_at"], desc("change_id")
    )
    # The state holds the center's attributes after the event, or null if the event closes it.
    events = union_all(
        [
            centers.select("cost_center", attributes.alias("state")),
            deduplicated_changes.select(
                "cost_center",
                when(is_update(), attributes).alias("state"),
                col("changed_at").alias("valid_from"),
            ),
        ]
    )
    window_args = (["cost_center"], ["valid_from"])
    state_changes = (
        with_window_measures(
            events, *window_args, before=previous_non_null(struct("state"))
        )
        .filter(~col("state").eqNullSafe(col("before.state")))
        .drop("before")
    )
    is_open = col("state").isNotNull()
    versions = with_window_measures(
        state_changes,
        *window_args,
        version_no=running_sum(is_open.cast("int")),
        valid_to=next_non_null("valid_from"),
    )
    return versions.filter(is_open).select(
        "cost_center",
        col("version_no").cast("int"),
        "state.*",
        "valid_from",
        "valid_to",
    )
