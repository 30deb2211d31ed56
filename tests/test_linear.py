"""Tests comparing least squares from merged moments with NumPy fits on the full dataset."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col
from tests.support import (
    run_reference_sql,
    fit_least_squares,
    compute_rmse,
    collect_sorted_rows,
    load_train_test,
)
from tillcast.columns import LABEL
from tillcast.models import moments as moments_module
from tillcast.models.linear import fit_linear_by, solve
from tillcast.models.moments import Moments, partial_moments
from tillcast.plans.evaluation import rolling_origin_backtest


@pytest.fixture(scope="module")
def sets(awkward_dir):
    return load_train_test(awkward_dir)


def compute_frame_moments(pdf):
    return Moments.of(list(pdf), pdf.to_numpy(float), np.ones(len(pdf)))


@pytest.mark.parametrize("rows", [1, 2, 3, 200])
def test_collinear_features_get_minimum_norm_unscaled_weights(rows):
    a, b, noise = np.random.default_rng(0).normal(size=(3, rows))
    x = pd.DataFrame({"a": 1e5 * a, "b": b, "both": 1e3 * a + 7 * b, "fixed": 2022.1})
    y = 3 * a - b + noise
    centered = (x - x.mean()).assign(fixed=0.0)
    expected = np.linalg.pinv(centered, rcond=1e-13) @ (y - y.mean())

    fit = solve(compute_frame_moments(x.assign(y=y)), list(x), "y")
    assert list(fit.weights.values()) == pytest.approx(expected, rel=1e-6, abs=1e-12)
    assert fit.intercept == pytest.approx(y.mean() - x.mean() @ expected)


def test_rejects_infinite_training_values():
    with pytest.raises(ValueError, match="infinite"):
        solve(
            compute_frame_moments(pd.DataFrame({"x": [1, np.inf], "y": [1, 2]})),
            ["x"],
            "y",
        )


def test_partial_moments_are_tree_aggregated_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(moments_module, "FAN_IN", 2)
    df = spark.range(0, 1000, 1, 7).selectExpr("id AS x", "id * id AS y")
    partials = partial_moments(df, ["x", "y"], col("x") % 2).collect()
    odd_partials = [packed for group, packed in partials if group == 1]
    merged = Moments.merge(["x", "y"], odd_partials)
    x = np.arange(1, 1000, 2)
    assert len(odd_partials) <= 2
    assert (merged.rows, merged.mean("x")) == (500, pytest.approx(500))
    assert merged.std("y") == pytest.approx(np.std(x**2, ddof=1))
    assert merged.correlation("x", "y") == pytest.approx(np.corrcoef(x, x**2)[0, 1])


def test_backtest_folds_train_only_on_earlier_rows(spark, awkward_dir, sets):
    pdf = pd.concat(sets)
    cutoffs = (
        run_reference_sql(awkward_dir, "date_cutoffs")
        .sort_by("tenths")["cutoff_date"]
        .to_pylist()
    )
    expected = []
    for fold, (cutoff, end) in enumerate(zip(cutoffs, cutoffs[1:]), start=1):
        train = pdf[pdf.week_date <= cutoff]
        test = pdf[(pdf.week_date > cutoff) & (pdf.week_date <= end)]
        rmse = pytest.approx(compute_rmse(fit_least_squares(train), test))
        expected.append((fold, cutoff, end, len(train), len(test), rmse))
    assert collect_sorted_rows(rolling_origin_backtest(spark, awkward_dir)) == expected


def test_string_keys_get_separate_models_even_if_numerically_equal(spark):
    slopes = {"07": 2.0, "7": -1.0, "toys": 0.5}
    rows = [
        (dept, float(x), slope * x) for dept, slope in slopes.items() for x in range(9)
    ]
    train = spark.createDataFrame([*rows, ("rare", 1.0, 1.0)], ["dept_id", "x", LABEL])
    fits = fit_linear_by(train, "dept_id", ["x"], min_rows=2)
    assert dict(fits.select("dept_id", "weight_x").collect()) == pytest.approx(slopes)
