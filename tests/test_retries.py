"""Test that retrying partially completed tasks neither drops nor duplicates rows."""

import pytest
from pyspark import TaskContext

from ledgerwright.distributed.ordered import with_window_measures, running_sum
from ledgerwright.sources.scratch import materialize
from ledgerwright.tables import Table
from tests.support.comparison import rows

NUMBERS = range(4_000)


@pytest.fixture
def flaky_numbers(spark, configure):
    """Return a DataFrame whose tasks fail on their first attempt, after emitting all rows."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up outage")

    return spark.range(len(NUMBERS), numPartitions=3).mapInArrow(fail_once, "id long")


def test_replace_table_writes_each_row_exactly_once(store, flaky_numbers):
    stored_df = store.replace_table(Table("numbers", {"id": "bigint"}), flaky_numbers)
    assert rows(stored_df) == [(n,) for n in NUMBERS]


def test_materialize_writes_each_row_exactly_once(flaky_numbers):
    assert rows(materialize(flaky_numbers)) == [(n,) for n in NUMBERS]


def test_running_totals_are_unaffected_by_retries(flaky_numbers, many_partitions):
    totals_df = with_window_measures(flaky_numbers, [], ["id"], total=running_sum("id"))
    assert rows(totals_df) == [(n, n * (n + 1) // 2) for n in NUMBERS]
