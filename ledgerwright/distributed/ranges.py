"""Range lookups against fixed, sorted boundaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, lit, when


def count_below(boundaries: Column, max_length: int, value: Column) -> Column:
    """Count the boundaries less than ``value`` using binary search.

    ``boundaries`` must be a sorted array of at most ``max_length`` elements.
    """

    def advance(count: Column, step: Column) -> Column:
        return when(get(boundaries, count + step - 1) < value, count + step).otherwise(
            count
        )

    steps = [2**power for power in reversed(range(max(max_length, 1).bit_length()))]
    return aggregate(lit(steps), lit(0), advance)
