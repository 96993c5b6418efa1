"""Tests that compare jobs with their reference SQL on generated, edge-case and empty tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows, run_reference_query
from weekbook.jobs import JOBS
from weekbook.sql_definitions import defined_results, resolve_dependencies

TABLE_JOBS = [
    name
    for name, job in JOBS.items()
    if "data_dir" in inspect.signature(job).parameters
]
JOBS_WITH_REFERENCE_SQL = [name for name in TABLE_JOBS if name in defined_results()]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future for each selected job and dataset. Small jobs mostly wait, so they run concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]

    def run_job(name: str, data_dir: str):
        return JOBS[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(results, request, name, tables):
    expected = run_reference_query(name, request.getfixturevalue(tables))
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_reference_sql_returns_rows_for_edge_case_tables(awkward_dir, name):
    assert run_reference_query(name, awkward_dir).num_rows > 0


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name in TABLE_JOBS if name != "combined_report"]
)
def test_empty_tables_produce_no_rows(results, name, tables):
    assert results[name, tables].result().num_rows == 0


def test_every_sql_definition_is_used_by_a_job():
    assert {
        dependency
        for name in JOBS_WITH_REFERENCE_SQL
        for dependency in resolve_dependencies(name)
    } == set(defined_results())
