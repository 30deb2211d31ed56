"""Tests for reading input tables: required inputs, optional columns and value normalization."""

import math
import random
from datetime import date

import pyarrow as pa
import pytest

from tests import chain
from tests.support import run_reference_sql, collect_sorted_rows
from tillcast.columns import COVARIATES
from tillcast.errors import MissingInputError
from tillcast.operators.panel import join_covariates
from tillcast.plans.preparation import feature_table, joined_panel, lag_features
from tillcast.sources.layouts import READINGS, SALES
from tillcast.sources.tables import conform, read_inputs

DAY = date(2021, 1, 1)


def make_sales_with_column(spark, column_ddl, values):
    rows = [(sale_id, 1, 1, DAY, 1.0, value) for sale_id, value in enumerate(values)]
    schema = (
        "sale_id long, store_id long, dept_id long, week_date date, weekly_sales double"
    )
    return conform(spark.createDataFrame(rows, f"{schema}, {column_ddl}"), SALES)


def test_error_lists_all_missing_tables(spark, tmp_path):
    input_dir = chain.write_tables(tmp_path, {"store_covariates": []})
    with pytest.raises(
        MissingInputError, match=r"dept_sales\.parquet, .*stores\.parquet"
    ):
        read_inputs(spark, input_dir)


def test_error_lists_missing_required_columns(spark):
    df = spark.createDataFrame([], "sale_id long, store_id long, week_date date")
    with pytest.raises(
        MissingInputError, match="dept_sales lacks .*: dept_id, weekly_sales"
    ):
        conform(df, SALES)


def test_column_aliases_resolve_in_priority_order(spark):
    columns = ["sale_id", "Store", "Dept", "Date", "weekly_sales", "Weekly_Sales"]
    row = conform(
        spark.createDataFrame([(1, 2, 3, "2021-01-01", 4, 5)], columns), SALES
    ).first()
    assert (row.store_id, row.dept_id, row.week_date) == (2, 3, DAY)
    assert (row.weekly_sales, row.weekly_sales_1) == (5.0, 4)


@pytest.mark.parametrize(
    "dtype, values, wanted",
    [
        (
            "string",
            ["TRUE", "yes", "1", "y", " yes", "no", None],
            [1, 1, 1, 0, 0, 0, 0],
        ),
        ("boolean", [True, False, None], [1, 0, 0]),
        ("double", [1.0, 0.0, math.nan, None], [1, 0, 0, 0]),
    ],
)
def test_flags_are_normalized_to_integers(spark, dtype, values, wanted):
    empty_readings = spark.createDataFrame([], "store_id long, week_date date")
    panel = join_covariates(
        make_sales_with_column(spark, f"is_holiday {dtype}", values), empty_readings
    )
    assert [
        flag for _, flag in collect_sorted_rows(panel.select("sale_id", "is_holiday"))
    ] == wanted


def test_join_sets_holiday_from_either_side_and_suffixes_overlapping_columns(spark):
    sales = make_sales_with_column(spark, "is_holiday string", ["no"]).selectExpr(
        "*", "'left' AS note"
    )
    columns = ["reading_id", "store_id", "week_date", "is_holiday", "note"]
    readings = conform(
        spark.createDataFrame([(1, 1, DAY, "Yes", "right")], columns), READINGS
    )
    row = join_covariates(sales, readings).first()
    assert (row.is_holiday, row.note_x, row.note_y) == (1, "left", "right")


def test_missing_optional_columns_default_to_zero_without_dropping_rows(
    spark, tmp_path, awkward_dir
):
    tables = chain.make_edge_case_tables()
    required_cols = {
        "dept_sales": range(5),
        "store_covariates": range(3),
        "stores": range(1),
    }
    minimal_tables = {
        name: chain.as_table(name, tables[name]).select(required_cols[name])
        for name in required_cols
    }
    input_dir = chain.write_tables(tmp_path, minimal_tables)

    features = feature_table(spark, input_dir)
    assert collect_sorted_rows(
        features.select("is_holiday", *COVARIATES).distinct()
    ) == [(0, 0, 0, 0, 0)]
    assert features.count() > run_reference_sql(awkward_dir, "feature_table").num_rows
    assert (
        joined_panel(spark, input_dir).dtypes == joined_panel(spark, awkward_dir).dtypes
    )


def test_null_or_nan_in_unknown_column_drops_row(spark, tmp_path):
    tables = chain.make_edge_case_tables()
    tables["stores"] = pa.table({"store_id": [1, 2, 3], "rent": [None, math.nan, 5.0]})
    features = feature_table(spark, chain.write_tables(tmp_path, tables))
    assert collect_sorted_rows(features.select("store_id").distinct()) == [(3,)]
