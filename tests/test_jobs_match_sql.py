"""Every job with a reference SQL query must match that query's result exactly."""

import importlib

import pytest

from roughselect.jobs.catalog import all_jobs
from tests.support import assert_matches_sql


def _find_jobs_with_sql():
    """Yield each job paired with the SQL constant of the same name in its ``*_sql`` module."""
    for name, job in all_jobs().items():
        queries = vars(importlib.import_module(f"{job.__module__}_sql"))
        if name.upper() in queries:
            yield pytest.param(job, queries[name.upper()], id=name)


JOBS = list(_find_jobs_with_sql())


def test_all_reference_queries_are_discovered():
    assert len(JOBS) == 82


@pytest.mark.parametrize(("job", "sql"), JOBS)
def test_matches_sql_on_typical_data(spark, small_data, job, sql):
    assert_matches_sql(job(spark, small_data), sql, small_data)


@pytest.mark.usefixtures("nothing_broadcast")
@pytest.mark.parametrize(("job", "sql"), JOBS)
def test_matches_sql_on_edge_case_data_without_broadcasts(
    spark, awkward_data, job, sql
):
    assert_matches_sql(job(spark, awkward_data), sql, awkward_data)
