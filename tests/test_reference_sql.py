"""Every job with reference SQL returns exactly the rows of that SQL, on the odd tables and at sf0.01."""

import os

import pytest

from shoplens.catalog import JOBS, REFERENCE_SQL

from oracle import assert_matches_sql

CHECKED = sorted(REFERENCE_SQL)


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    tables = os.path.join(data_dir, "odd")
    assert_matches_sql(JOBS[name](spark, tables), tables, REFERENCE_SQL[name])


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_reference_sql_at_sf001(spark, data_dir, name):
    tables = os.path.join(data_dir, "sf0.01")
    assert_matches_sql(JOBS[name](spark, tables), tables, REFERENCE_SQL[name])
