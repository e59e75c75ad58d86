"""Every job that has a DuckDB statement returns the same rows as it."""

import pytest
from frames import assert_same_rows, duck

from wxflow import jobs
from wxflow.operators import sql_statements

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sql_statements.names())
def test_job_matches_statement(spark, data_root, scale, name):
    tables = data_root / scale
    got = getattr(jobs, name)(spark, str(tables)).toPandas()
    expected = duck(tables).sql(sql_statements.load(name)).df()
    assert_same_rows(got, expected)
