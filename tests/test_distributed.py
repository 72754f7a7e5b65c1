"""Test distributed primitives against brute-force implementations on multi-partition data."""

import random
from collections import defaultdict
from decimal import Decimal
from itertools import accumulate, pairwise, product

import duckdb
import pytest
from pyspark.sql.functions import col, count_if, desc, lit, spark_partition_id

from ledgerwright.distributed import ordered
from ledgerwright.distributed.clearing import (
    clear_latest_first,
    clear_oldest_first,
    match_payments_to_bills,
)
from ledgerwright.distributed.graphs import (
    connected_components,
    strongly_connected_components,
)
from ledgerwright.distributed.hot_keys import deduplicate_and_sort, apply_per_key
from ledgerwright.distributed.joins import join_many_to_many
from ledgerwright.distributed.medians import lower_median
from ledgerwright.distributed.series import fill_with_zeros
from ledgerwright.distributed.similarity import one_edit_apart
from tests.support.comparison import collect_ordered_rows, rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def first_non_null(values):
    return next((value for value in values if value is not None), None)


@pytest.mark.parametrize("group", [[], ["team"]])
def test_window_measures_span_block_boundaries(spark, group):
    rng = random.Random(1)
    # The long run of nulls forces values to propagate across all-null blocks.
    data = [
        (
            n,
            rng.choice(["hot", "hot", "cold", None]),
            None if 60 < n < 220 else rng.randint(-9, 9),
        )
        for n in range(300)
    ]
    result_df = ordered.with_window_measures(
        spark.createDataFrame(data, "n int, team string, value int"),
        group,
        [desc("n")],
        total=ordered.running_sum("value"),
        place=ordered.row_number(),
        highest=ordered.preceding_max("value"),
        before=ordered.previous_non_null("value"),
        latest=ordered.previous_non_null("value", includes_own=True),
        after=ordered.next_non_null("value"),
    )

    rows_by_group = defaultdict(list)
    for row in reversed(data):
        rows_by_group[row[1] if group else None].append(row)
    expected = []
    for group_rows in rows_by_group.values():
        values = [value for _, _, value in group_rows]
        for i, (row, total) in enumerate(
            zip(group_rows, accumulate(value or 0 for value in values))
        ):
            preceding_max = max(
                (value for value in values[:i] if value is not None), default=None
            )
            previous, latest = (
                first_non_null(reversed(values[:end])) for end in (i, i + 1)
            )
            expected.append(
                (
                    *row,
                    total,
                    i + 1,
                    preceding_max,
                    previous,
                    latest,
                    first_non_null(values[i + 1 :]),
                )
            )
    assert rows(result_df) == sorted(expected)


def test_large_group_is_evenly_partitioned(spark):
    numbered_df = ordered.with_window_measures(
        spark.range(7_000), [], ["id"], place=ordered.row_number()
    )
    partition_sizes = rows(
        numbered_df.groupBy(spark_partition_id()).agg(count_if(col("place") > 0))
    )
    assert (
        len(partition_sizes) == 7 and max(count for _, count in partition_sizes) < 1_500
    )


@pytest.fixture
def a_third_alike(spark):
    """Return keys 1 to 3,000, with every third key replaced by the hot key 0."""
    return spark.range(1, 3_001).selectExpr("IF(id % 3 = 0, 0, id) AS key")


def test_apply_per_key_isolates_hot_key(a_third_alike):
    subsets = []

    def count_by_key(subset_df):
        subsets.append(subset_df)
        return subset_df.groupBy("key").count()

    assert rows(apply_per_key(a_third_alike, "key", count_by_key)) == rows(
        a_third_alike.groupBy("key").count()
    )
    regular_df, hot_df = subsets
    assert regular_df.filter("key = 0").isEmpty()
    assert hot_df.count() < 1_050


def test_deduplicate_and_sort_handles_skewed_keys(a_third_alike):
    result_df = deduplicate_and_sort(
        a_third_alike.selectExpr("key % 2 AS odd", "key"), ["key"], ["odd"]
    )
    keys = [0, *[key for key in range(3_001) if key % 3]]
    assert collect_ordered_rows(result_df) == sorted((key % 2, key) for key in keys)


def test_lower_median_is_exact_for_small_tied_and_large_groups(spark):
    small_df = spark.createDataFrame(
        [
            ("one", 5),
            ("two", 9),
            ("two", 1),
            ("two", None),
            (None, 4),
            (None, 4),
            (None, 7),
        ],
        "team string, value long",
    )
    # These values exceed double precision, and there are too many for the sketch to be exact.
    large_df = spark.range(200_001).select(
        lit("large"), 10**17 + col("id") * 7_919 % 200_001
    )
    medians_df = lower_median(small_df.union(large_df), "team", "value", "median")
    assert rows(medians_df) == [
        (None, 3, 4),
        ("large", 200_001, 10**17 + 100_000),
        ("one", 1, 5),
        ("two", 2, 1),
    ]


def test_series_are_zero_filled_from_first_row_or_explicit_start(spark):
    totals_df = spark.createDataFrame(
        [("a", 2, 5), ("a", 4, 7)], "team string, step long, value int"
    )
    assert rows(fill_with_zeros(totals_df, ["team"], "step", 5), "step", "value") == [
        (2, 5),
        (3, 0),
        (4, 7),
        (5, 0),
    ]
    assert rows(
        fill_with_zeros(totals_df, ["team"], "step", 4, first=1), "step", "value"
    )[0] == (1, 0)


def group_by_label(labels_df):
    groups = defaultdict(set)
    for node, component in rows(labels_df, "node", "component"):
        groups[component].add(node)
    assert all(component in nodes for component, nodes in groups.items())
    return sorted(map(sorted, groups.values()))


def find_strongly_connected_components(edges):
    reachable = defaultdict(set)
    for source, target in edges:
        reachable[source].add(target)
    for via, node in product(list(reachable), repeat=2):
        if via in reachable[node]:
            reachable[node] |= reachable[via]
    components = {
        frozenset(b for b in reachable[a] if a in reachable.get(b, ()))
        for a in reachable
    }
    return sorted(sorted(component) for component in components if len(component) > 1)


def test_connected_components_handles_long_paths_stars_and_cycles(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    nodes = [f"n{n}" for n in random.Random(2).sample(range(10_000), 400)]
    path = nodes[:300]
    star = nodes[300:380]
    cycle = nodes[380:]
    edges = [
        *pairwise(path),
        *[(leaf, star[0]) for leaf in star[1:]],
        *pairwise(cycle + cycle[:1]),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "source string, target string")
    )
    assert group_by_label(result_df) == sorted(map(sorted, [path, star, cycle]))


def test_strongly_connected_components_match_brute_force(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(2**60, 2**60 + 1_000), 70)
    cycles = [nodes[:30], nodes[30:33], nodes[33:35], nodes[35:40]]
    edges = [edge for cycle in cycles for edge in pairwise(cycle + cycle[:1])]
    edges += [(a[0], b[0]) for a, b in pairwise(cycles)]
    edges += [tuple(rng.sample(nodes[38:], 2)) for _ in range(40)]
    result_df = strongly_connected_components(
        spark.createDataFrame(edges, "source long, target long")
    )
    assert group_by_label(result_df) == find_strongly_connected_components(edges)


@pytest.mark.parametrize("clear", [clear_oldest_first, clear_latest_first])
def test_clearing_matches_sequential_payment_application(spark, clear):
    rng = random.Random(4)
    data = [
        (
            rng.choice(["hot", "hot", "cold"]),
            n,
            rng.random() < 0.5,
            Decimal(rng.randint(1, 6)),
        )
        for n in range(200)
    ]
    df = spark.createDataFrame(
        data, "team string, n int, is_bill boolean, amount decimal(18,2)"
    )

    is_lifo = clear is clear_latest_first
    queue = data[::-1] if is_lifo else data
    bills = [(team, n) for team, n, is_bill, _ in queue if is_bill]
    payments = [(team, n) for team, n, is_bill, _ in queue if not is_bill]
    remaining = {n: amount for _, n, _, amount in data}
    expected = []
    for (team, payment), (bill_team, bill) in product(payments, bills):
        is_eligible = team == bill_team and (bill < payment or not is_lifo)
        if is_eligible and (applied := min(remaining[payment], remaining[bill])):
            remaining[payment] -= applied
            remaining[bill] -= applied
            expected.append((bill, payment, f"{applied:.2f}"))
    cleared_df = clear(df, ["team"], ["n"]).selectExpr(
        "bill.n AS b", "payment.n AS p", "applied"
    )
    assert rows(cleared_df) == sorted(expected)


def test_one_edit_apart_finds_every_pair_within_a_block(spark):
    texts = [
        "".join(letters)
        for size in range(1, 5)
        for letters in product("AB", repeat=size)
    ]
    data = [(1, text) for text in texts] + [(2, "AAC")]
    df = spark.createDataFrame(data, "block int, text string")
    all_pairs_sql = "SELECT 1, a, b FROM unnest($1) x (a), unnest($1) y (b) WHERE levenshtein(a, b) = 1"
    expected = duckdb.execute(all_pairs_sql, [texts]).fetchall()
    assert rows(one_edit_apart(df, ["block"], "text", "other")) == sorted(expected)


def test_payments_match_open_bills_in_lifo_order(spark):
    rng = random.Random(6)
    data = [(n, rng.random() < 0.5) for n in range(200)]
    stack, expected = [], []
    for n, is_bill in data:
        if is_bill:
            stack.append(n)
        elif stack:
            expected.append((n, stack.pop()))
    matched_df = match_payments_to_bills(
        spark.createDataFrame(data, "n int, is_bill boolean"), [], ["n"], col("n")
    )
    assert rows(matched_df, "n", "bill") == expected


def test_skewed_join_returns_all_pairs_across_multiple_partitions(spark):
    left_df, right_df = (
        spark.range(600).selectExpr("id div 590 AS key", f"id AS {n}") for n in "ab"
    )
    pairs_df = join_many_to_many(left_df, right_df, ["key"])
    assert pairs_df.distinct().count() == pairs_df.count() == 590**2 + 10**2
    partition_sizes = [
        count for _, count in rows(pairs_df.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 0.5 * sum(partition_sizes)
