"""Check that every job with an equivalent SQL query returns the same rows on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from duebook.jobs import JOBS
from duebook.plain_sql import get_job_sql
from duebook.session import session_settings
from tests.support import LARGE_SCALE_CONF, assert_matches_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_job_sql(job)]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark):
    """Run the selected tests' comparisons on one dataset concurrently, because each leaves most cores idle."""
    source = request.getfixturevalue(f"{request.param}_source")
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    job_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]

    def compare_with_sql(name):
        assert_matches_sql(JOBS[name](spark, source), JOBS[name], source)

    with session_settings(
        spark, LARGE_SCALE_CONF if request.param == "awkward" else {}
    ):
        pool = ThreadPoolExecutor(4)
        yield {name: pool.submit(compare_with_sql, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_plain_sql(comparisons, name):
    comparisons[name].result()
