"""Build dimension tables from master data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerwright.distributed.ordered import with_window_measures, row_number
from ledgerwright.ledger import Ledger
from ledgerwright.operators.cleaning import conform_to_schema, union_all
from ledgerwright.tables import MASTER_DATA, Dimension

_MEMBER_COLUMNS = ["member_name", "attribute_1", "attribute_2", "attribute_3"]


def assign_surrogate_keys(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Assign sequential surrogate keys from 1, ordered by code so that they are deterministic."""
    members = members.drop(dimension.key)
    if dimension.grows:
        return with_window_measures(
            members, [], [dimension.code], **{dimension.key: row_number()}
        )
    row_num = F.row_number().over(Window.orderBy(dimension.code))
    return members.withColumn(dimension.key, row_num.cast("bigint"))


def build_dimension(master_data: DataFrame, dimension: Dimension) -> DataFrame:
    """Conform master data to the dimension schema and assign new keys. Strings are unchanged."""
    members = conform_to_schema(master_data, dimension)
    return assign_surrogate_keys(members, dimension).select(*dimension.columns)


def dimension_members(ledger: Ledger) -> DataFrame:
    """Union the members of all five master-data dimensions, aligning attributes by position."""
    return union_all(
        ledger.read(dimension).select(
            lit(dimension.name).alias("table_name"),
            col(dimension.code).alias("code"),
            col(dimension.key).alias("member_key"),
            *[
                col(source).alias(target)
                for source, target in zip(dimension.attributes, _MEMBER_COLUMNS)
            ],
        )
        for dimension in MASTER_DATA
    )
