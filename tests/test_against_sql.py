"""Check that every job with a reference SQL query matches it on edge-case input tables."""

import functools
import importlib
import importlib.util

import pytest

from forkcast.catalogue import get_jobs
from tests.support import assert_same_rows, run_concurrently, query_inputs


def get_reference_sql(job) -> str | None:
    module = f"{job.__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), job.__name__.upper(), None
    )


JOBS_WITH_SQL = {
    name: job for name, job in get_jobs().items() if get_reference_sql(job)
}


@pytest.fixture(scope="module")
def results(request, spark, odd_dir):
    def run_job(name):
        return JOBS_WITH_SQL[name](spark, odd_dir).toArrow()

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    yield from run_concurrently(
        {name: functools.partial(run_job, name) for name in selected_jobs}
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(name, results, odd_dir):
    expected = query_inputs(get_reference_sql(JOBS_WITH_SQL[name]), odd_dir)
    assert len(expected) > 0
    assert_same_rows(results[name].result(), expected)
