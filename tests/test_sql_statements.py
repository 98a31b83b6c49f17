"""Verify that each job with a SQL statement returns the same result as that statement."""

from pathlib import Path

import pytest

from tests.support import assert_matches_sql, submit_checks, settings
from tillhouse.jobs import JOBS
from tillhouse.sql import expected_sql

JOBS_DOC_PATH = Path(__file__).parents[1] / "docs" / "jobs.md"
JOBS_WITH_SQL = [name for name, job in JOBS.items() if expected_sql(job)]


@pytest.fixture(scope="module")
def on_odd_tables(request, spark, odd):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        return submit_checks(
            request,
            test_odd_tables_outside_utc,
            lambda name: assert_matches_sql(spark, JOBS[name], odd),
        )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_odd_tables_outside_utc(on_odd_tables, name):
    on_odd_tables[name].result()
