"""Tests for tree model hyperparameters and holdout accuracy."""

import numpy as np
import pytest

from tests.support import assert_tables_equal, run_reference_sql, load_train_test
from tillcast.columns import LABEL, PANEL_ROW
from tillcast.plans import holdout


def test_all_four_full_size_models_beat_naive_baseline(spark, sample_dir):
    train, test = load_train_test(sample_dir)
    blend = holdout.blended_forecast(spark, sample_dir).toArrow()
    linear = blend.select([*PANEL_ROW, "pred_linear"]).rename_columns(
        {"pred_linear": "pred"}
    )
    assert_tables_equal(
        linear, run_reference_sql(sample_dir, "linear_forecast"), tolerance=1e-5
    )

    pdf = blend.to_pandas()
    preds = pdf[list(holdout.BLEND_COLUMNS)]
    naive_mae = (test.lag_1 - test[LABEL]).abs().mean()
    assert (preds.sub(pdf[LABEL], axis=0).abs().mean() < 0.9 * naive_mae).all()
    assert pdf.pred_forest.between(train[LABEL].min(), train[LABEL].max()).all()
    np.testing.assert_allclose(pdf.pred_blend, preds.mean(axis=1))
    np.testing.assert_allclose(pdf.spread, preds.max(axis=1) - preds.min(axis=1))


@pytest.mark.parametrize(
    "job",
    [
        holdout.random_forest_forecast,
        holdout.boosted_trees_forecast,
        holdout.histogram_boosting_forecast,
    ],
)
def test_every_test_row_gets_one_finite_prediction(spark, awkward_dir, job):
    scored = job(spark, awkward_dir, trees=2).toArrow()
    expected = run_reference_sql(awkward_dir, "linear_forecast")
    assert_tables_equal(scored.drop_columns("pred"), expected.drop_columns("pred"))
    assert np.isfinite(scored["pred"].to_numpy()).all()
