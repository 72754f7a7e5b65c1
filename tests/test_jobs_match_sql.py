"""Test that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerwright.cli import jobs
from ledgerwright.plans import reference_sql, list_sql_jobs
from tests.support.comparison import assert_same_table, run_sql


@pytest.fixture(scope="module")
def results(request, spark):
    """Start the selected cases concurrently up front, since one small job underutilizes Spark."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(job, data_dir):
        return jobs()[job](spark.newSession(), data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["job"], case["data"]): pool.submit(
            run_job, case["job"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", list_sql_jobs())
def test_job_matches_reference_sql(request, results, job, data):
    expected = run_sql(reference_sql(job), request.getfixturevalue(data))
    assert_same_table(results[job, data].result(), expected)
