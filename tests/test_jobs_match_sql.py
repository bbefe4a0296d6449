"""Check that every job with a reference SQL query matches it on sample, dirty and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rollcall.catalog import discover_jobs
from tests.support import assert_matches_sql

# These jobs have no exact expected result. Their behaviour is covered by their own test modules.
JOBS_WITHOUT_SQL = {
    "live_freshness_monitor",
    "approx_active_customers",
    "approx_latency_quantiles",
    "approx_hot_customers",
    "location_segments",
    "impute_age",
    "impute_country",
    "update_propensity",
    "anomalous_customers",
}
MAX_CONCURRENT_JOBS = 6

parametrize_jobs = pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if name not in JOBS_WITHOUT_SQL]
)


def compare(spark, name, data_dir):
    job = discover_jobs()[name]
    assert_matches_sql(job, job(spark, data_dir), data_dir)


@pytest.fixture(scope="class")
def comparisons(request, spark):
    """Run the class's selected comparisons concurrently, since query planning dominates runtime on small tables."""
    data_dir = request.getfixturevalue(request.cls.tables)
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {name: pool.submit(compare, spark, name, data_dir) for name in job_names}
    pool.shutdown(cancel_futures=True)


class TestSampleTables:
    tables = "sample_dir"

    @parametrize_jobs
    def test_job(self, name, comparisons):
        comparisons[name].result()


@pytest.mark.usefixtures("as_if_large")
class TestOddTablesInManyBatchesAndSegments(TestSampleTables):
    tables = "odd_dir"


class TestEmptyTables(TestSampleTables):
    tables = "empty_dir"
