"""Tests for calendar, lag and rolling features, the time-based split and their output tables."""

import math
from datetime import date, timedelta
from fractions import Fraction
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests import chain
from tests.support import (
    LARGE_SCALE_CONF,
    assert_tables_equal,
    run_reference_sql,
    collect_sorted_rows,
    settings,
)
from tillcast.columns import CALENDAR_FEATURES, FEATURES, PANEL_ROW
from tillcast.operators.features import with_calendar_features, with_history_features
from tillcast.operators.split import Timeline, split_by_time
from tillcast.plans.preparation import (
    incremental_feature_refresh,
    sort_panel,
    time_split,
)
from tillcast.sources.storage import small_table


def make_series(spark, amounts, store=1):
    """Build a single sales series with increasing gaps between dates."""
    rows = [
        (store, 1, chain.friday_of_week(n * n), amount)
        for n, amount in enumerate(amounts)
    ]
    schema = "store_id bigint, dept_id bigint, week_date date, weekly_sales double"
    return small_table(spark, rows, schema)


def column(df, name):
    return [row[name] for row in df.orderBy("store_id", "week_date").collect()]


def test_calendar_features_at_month_and_year_boundaries(spark):
    expected = [
        (date(2010, 1, 1), 2010, 1, 53, 4, 1, 0, 1),
        (date(2012, 2, 29), 2012, 2, 9, 2, 0, 1, 1),
        (date(2012, 4, 1), 2012, 4, 13, 6, 1, 0, 2),
        (date(2012, 12, 31), 2012, 12, 1, 0, 0, 1, 4),
    ]
    dates = small_table(spark, [row[:1] for row in expected], "week_date date")
    assert (
        collect_sorted_rows(
            with_calendar_features(dates).select("week_date", *CALENDAR_FEATURES)
        )
        == expected
    )


def test_history_features_are_row_based_and_partitioned_by_series(spark):
    df = make_series(spark, [10, 20, 30, 40, 50]).union(
        make_series(spark, [1000, 2000], store=2)
    )
    actual = with_history_features(df, lags=[1], windows=[3])
    assert column(actual, "lag_1") == [None, 10, 20, 30, 40, None, 1000]
    assert column(actual, "rolling_mean_3") == [None, None, None, 20, 30, None, None]
    assert column(actual, "rolling_std_3") == [None, None, None, 10, 10, None, None]


def test_rolling_mean_is_null_when_window_contains_null(spark):
    actual = with_history_features(
        make_series(spark, [10, None, 30, 40, 50, 60]), lags=[], windows=[3]
    )
    assert column(actual, "rolling_mean_3") == [None] * 5 + [40]


def test_rolling_std_is_numerically_stable_for_constant_and_large_values(spark):
    amounts = [0.1, 0.1, 0.1, 1e12 + 1, 1e12 + 2, 1e12 + 3, 0]
    stddevs = column(
        with_history_features(make_series(spark, amounts), lags=[], windows=[3]),
        "rolling_std_3",
    )
    assert (stddevs[3], stddevs[6]) == (0, 1)


@pytest.mark.parametrize("length, survivors", [(52, 0), (53, 1)])
def test_complete_only_drops_52_warm_up_rows(spark, length, survivors):
    assert (
        with_history_features(
            make_series(spark, range(length)), complete_only=True
        ).count()
        == survivors
    )


@given(st.lists(st.integers(0, 60), min_size=1), st.integers(0, 10))
def test_cutoff_is_interpolated_row_quantile(days, decile):
    dates = sorted(chain.FIRST_FRIDAY + timedelta(day) for day in days)
    distinct_dates = sorted(set(dates))
    timeline = Timeline(
        distinct_dates, [sum(day <= last for day in dates) for last in distinct_dates]
    )
    position = Fraction(decile * (len(dates) - 1), 10)
    low = dates[math.floor(position)].toordinal()
    high = dates[math.ceil(position)].toordinal()
    expected = date.fromordinal(
        math.floor(low + (high - low) * (position - math.floor(position)))
    )
    assert timeline.cutoff(decile / 10) == expected


def test_single_date_split_assigns_all_rows_to_train(spark):
    split = split_by_time(
        small_table(spark, [(chain.FIRST_FRIDAY,)] * 5, "week_date date")
    )
    assert split.train_rows == split.train.count() == 5
    assert split.test_rows == split.test.count() == 0


def test_time_split_writes_separate_train_and_test_sets_with_ordered_columns(
    spark, awkward_dir, out
):
    time_split(spark, awkward_dir, out)
    train = pq.read_table(f"{out}/train")
    test = pq.read_table(f"{out}/test")
    assert train.column_names == [*PANEL_ROW, *FEATURES]
    assert max(train["week_date"].to_pylist()) < min(test["week_date"].to_pylist())
    assert_tables_equal(
        pa.concat_tables([train, test]), run_reference_sql(awkward_dir, "feature_table")
    )


def test_sorted_export_file_order_matches_row_numbers(spark, awkward_dir, out):
    with settings(spark, LARGE_SCALE_CONF):
        numbered = sort_panel(spark, awkward_dir, out).toArrow().sort_by("row_no")
    files = sorted(Path(out, "sorted_panel").glob("*.parquet"))
    exported = pa.concat_tables(map(pq.read_table, files))
    assert len(files) > 1
    assert (
        exported.select(PANEL_ROW).to_pylist() == numbered.select(PANEL_ROW).to_pylist()
    )
    assert_tables_equal(exported, run_reference_sql(awkward_dir, "joined_panel"))
