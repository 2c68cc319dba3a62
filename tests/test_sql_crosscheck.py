"""Every job that has cross-check SQL returns exactly the rows that SQL returns."""

from __future__ import annotations

import pytest

from tests.crosscheck import assert_same_rows
from tickerlens.plans import catalog
from tickerlens.plans.sql import available, statement


@pytest.mark.parametrize("name", available())
def test_job_matches_sql(spark, medium_dir, name):
    job = catalog.JOBS[name]
    assert_same_rows(job(spark, medium_dir), medium_dir, statement(name))


@pytest.mark.parametrize("name", available())
def test_job_matches_sql_on_odd_rows(spark, name):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows folder")
    job = catalog.JOBS[name]
    assert_same_rows(job(spark, odd), odd, statement(name))
