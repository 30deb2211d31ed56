"""Tests for weekly grids, decomposition, Holt-Winters and seasonal clustering on synthetic series."""

import logging
from datetime import date

import numpy as np
import pytest

from tests import chain
from tests.support import collect_sorted_rows
from tillcast.models.clusters import cluster_profiles
from tillcast.operators.holt_winters import holt_winters
from tillcast.operators.weekly import weekly_grid
from tillcast.sources.storage import small_table

SALES_SCHEMA = "key int, week_date date, weekly_sales double"
SEASON = [3, -1, -4, 2]


def make_weekly_grid(spark, amounts):
    rows = [
        (1, chain.friday_of_week(t), float(y))
        for t, y in enumerate(amounts)
        if not np.isnan(y)
    ]
    return weekly_grid(small_table(spark, rows, SALES_SCHEMA), ["key"])


def to_sorted_pandas(df):
    return df.toArrow().sort_by("week_end").to_pandas()


def test_weeks_end_on_monday_and_gaps_are_zero_filled(spark):
    rows = [(1, date(2010, 2, day), y) for day, y in [(5, 1), (8, 2), (9, 4), (26, 8)]]
    weeks = to_sorted_pandas(weekly_grid(small_table(spark, rows, SALES_SCHEMA)))
    assert [day.day for day in weeks.week_end] == [8, 15, 22, 1]
    assert list(weeks.total) == [3, 4, 0, 8]


def test_holt_winters_forecasts_periodic_series_exactly(spark):
    forecast = to_sorted_pandas(
        holt_winters(
            make_weekly_grid(spark, np.resize(SEASON, 10) + 50), ["key"], 6, period=4
        )
    )
    assert list(forecast.pred) == pytest.approx(np.resize(SEASON, 16)[10:] + 50)


def test_cluster_count_is_capped_by_distinct_profiles(spark):
    vectors = [[1.0, 0.0]] * 400 + [[0.0, 1.0], [0.6, 0.8], [0.0, 1.0]]
    profiles = small_table(spark, enumerate(vectors), "key int, profile array<double>")
    assignments, centers = cluster_profiles(profiles, ["key"], 6)
    assert centers == [[1.0, 0.0], [0.0, 1.0], [0.6, 0.8]]
    assert collect_sorted_rows(assignments.groupBy("cluster_id").count()) == [
        (0, 400),
        (1, 2),
        (2, 1),
    ]
