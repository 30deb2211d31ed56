"""Jobs with an SQL equivalent match the output of their reference query in DuckDB."""

import pytest

from tests.support import assert_tables_equal, run_reference_sql
from tillcast.catalog import JOBS
from tillcast.sql import sql_names

JOBS_WITH_SQL = [name for name in JOBS if name in sql_names()]


@pytest.mark.parametrize(
    "name",
    ["time_split", "linear_forecast", "drop_reasons"],
)
def test_job_matches_reference_sql_on_sample_data(spark, sample_dir, name):
    assert_tables_equal(
        JOBS[name](spark, sample_dir),
        run_reference_sql(sample_dir, name),
        tolerance=1e-5,
    )
