"""Test that every job with an exact result matches its SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from firmledger.cli import all_jobs
from firmledger.definitions import list_sql_names, load_sql
from tests.support import assert_matches_sql

JOBS = all_jobs()


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, empty_dir, sample_dir):
    """Run the selected comparisons concurrently, since each is too small to saturate 8 cores."""
    data_dirs = {"awkward": awkward_dir, "empty": empty_dir, "sample": sample_dir}

    def compare(job_name: str, dataset: str) -> None:
        assert_matches_sql(
            JOBS[job_name](spark, data_dirs[dataset]),
            load_sql(job_name),
            data_dirs[dataset],
        )

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", sorted(JOBS.keys() - list_sql_names() - {"warehouse_integrity"})
)
def test_job_without_sql_definition_returns_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert JOBS[name](spark, empty_dir).collect() == []


def test_empty_warehouse_reports_only_is_published_checks(spark, empty_dir):
    report_df = JOBS["warehouse_integrity"](spark, empty_dir).drop("table_name")
    assert report_df.collect() == [("is_published", 1, 0)] * 10
