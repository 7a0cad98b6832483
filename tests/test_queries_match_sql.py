"""Tests that each job with a reference SQL query matches DuckDB's result on the same tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from larder.cli import discover_jobs
from tests.support import assert_same_rows, run_sql


def _get_job_sql(job) -> str | None:
    """Return the SQL constant named after the job from its sibling ``_sql`` module, if any."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


EXACT_QUERIES = {
    name: job for name, job in discover_jobs().items() if _get_job_sql(job)
}


@pytest.fixture(scope="module")
def folders(given_dir, odd_dir, empty_dir):
    return {"given": given_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected test cases concurrently, since small queries leave most cores idle."""

    def run_query(name, tables):
        return EXACT_QUERIES[name](spark, folders[tables]).toArrow()

    cases = [item for item in request.session.items if "results" in item.fixturenames]
    pool = ThreadPoolExecutor(4)
    yield {case.name: pool.submit(run_query, **case.callspec.params) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["given", "odd", "empty"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(request, results, folders, name, tables):
    expected = run_sql(_get_job_sql(EXACT_QUERIES[name]), folders[tables])
    assert expected.num_rows > 0 or tables == "empty"
    assert_same_rows(results[request.node.name].result(), expected)
