"""Test helpers for comparing tables and computing expected results without Spark."""

from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.columns import FEATURES, LABEL
from tillcast.operators.skew import HOT_ROWS_SETTING
from tillcast.sql import standalone_sql

# Spark config that forces small tables through the code paths for large, skewed data.
LARGE_SCALE_CONF = {
    HOT_ROWS_SETTING: "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_sql(data_dir, statement) -> pa.Table:
    """Run a SQL statement in DuckDB with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement))


def run_reference_sql(data_dir, name) -> pa.Table:
    return run_sql(data_dir, standalone_sql(name))


def as_arrow(table) -> pa.Table:
    if isinstance(table, pd.DataFrame):
        return pa.Table.from_pandas(table, preserve_index=False)
    return table.toArrow() if isinstance(table, DataFrame) else table


def assert_tables_equal(actual, expected, tolerance=1e-6):
    """Assert equal column names, types and rows, ignoring row order, with a tolerance on floats."""
    actual, expected = as_arrow(actual), as_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        assert actual[name].equals(expected[name]), name
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], 1e-9, tolerance, err_msg=name
        )


def collect_sorted_rows(df, *sort_columns) -> list[tuple]:
    return [tuple(row) for row in df.orderBy(*(sort_columns or df.columns)).collect()]


def get_physical_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def load_train_test(data_dir) -> tuple[pd.DataFrame, pd.DataFrame]:
    pdf = run_reference_sql(data_dir, "time_split").to_pandas()
    return pdf[pdf.subset == "train"], pdf[pdf.subset == "test"]


def fit_least_squares(train_pdf, features=FEATURES):
    """Fit least squares on the full training set with NumPy and return a prediction function."""
    x = train_pdf[list(features)].to_numpy(float)
    y = train_pdf[LABEL].to_numpy()
    centered = (x - x.mean(axis=0)) * (np.ptp(x, axis=0) > 1e-9)
    weights = np.linalg.lstsq(centered, y - y.mean(), rcond=1e-12)[0]
    return (
        lambda pdf: (pdf[list(features)].to_numpy(float) - x.mean(axis=0)) @ weights
        + y.mean()
    )


def compute_rmse(predict, pdf) -> float | None:
    return (
        float(np.sqrt(np.mean((predict(pdf) - pdf[LABEL]) ** 2))) if len(pdf) else None
    )
