"""Test that every job with reference SQL returns the same columns, types and rows as that SQL."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from limitwatch import catalog
from limitwatch.runtime import session_settings
from tests.support import LARGE_TABLE_CONF, assert_matches_sql

JOBS_WITH_SQL = {
    name: job
    for name, job in catalog.discover_jobs().items()
    if catalog.get_reference_sql(job)
}
# Session settings for each campaign fixture. One load timestamp in the dirty campaign falls in
# Toronto's daylight saving gap, which must not affect the results.
CAMPAIGNS = {
    "sample_dir": {},
    "tangled_dir": LARGE_TABLE_CONF | {"spark.sql.session.timeZone": "America/Toronto"},
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=CAMPAIGNS)
def comparisons(request, spark) -> dict[str, Future]:
    """Run the selected jobs' comparisons concurrently, since tiny queries leave cores idle."""
    data_dir = request.getfixturevalue(request.param)
    tests = request.session.items
    cases = [test.callspec.params for test in tests if test.module is request.module]
    job_names = [case["name"] for case in cases if case["comparisons"] == request.param]

    def compare_with_sql(job: catalog.Job) -> None:
        assert_matches_sql(job(spark, data_dir), job, data_dir)

    with session_settings(spark, CAMPAIGNS[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        return {
            name: pool.submit(compare_with_sql, JOBS_WITH_SQL[name])
            for name in job_names
        }


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
