"""Every job with a SQL statement of its result equals DuckDB on the same tables."""

import pytest

from roadimpact.plans.catalog import JOBS
from roadimpact.plans.reference_sql import sql_by_query
from tests.compare import diff

SQL = sql_by_query()
NAMES = sorted(n for n in SQL if n in JOBS)


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, sf_small, name):
    assert diff(JOBS[name](spark, sf_small), sf_small, SQL[name]) is None


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, odd_dir, name):
    assert diff(JOBS[name](spark, odd_dir), odd_dir, SQL[name]) is None
