"""End-to-end tests for training runs, model persistence and the CLI."""

import logging
from pathlib import Path

import pytest
from pyspark.ml import Estimator, PipelineModel
from tests.support import assert_tables_equal, run_reference_sql
from tillcast.cli import build_parser, main
from tillcast.errors import MissingInputError
from tillcast.functions.metrics import rmse
from tillcast.models.linear import LinearFit
from tillcast.models.persistence import load_model, predict, save_best_model
from tillcast.operators.split import split_by_time

MODELS = ["linear", "random_forest", "boosted_trees", "histogram_boosting"]


class FailingEstimator(Estimator):
    def _fit(self, dataset):
        raise RuntimeError("out of order")


def refuse(*_):
    raise OSError("disk full")


@pytest.fixture(scope="module")
def split(spark, awkward_dir):
    return split_by_time(
        spark.createDataFrame(run_reference_sql(awkward_dir, "feature_table"))
    )


def test_previous_best_model_is_removed_only_after_successful_save(
    spark, out, monkeypatch
):
    model = LinearFit(0.0, {"a": 1.0}).as_model()
    previous_path = save_best_model(model, out, "linear")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(PipelineModel, "save", refuse)
        save_best_model(model, out, "linear", rivals=MODELS)
    assert len(load_model(spark, previous_path).stages) == 2
    save_best_model(model, out, "boosted_trees", rivals=MODELS)
    assert [path.name for path in Path(out).glob("best_model_*")] == [
        "best_model_boosted_trees"
    ]


def test_saved_model_is_overwritten_and_resolves_features_by_name(spark, out):
    save_best_model(LinearFit(0.0, {"a": 0.0}).as_model(), out, "linear")
    path = save_best_model(
        LinearFit(-1.5, {"a": 2.0, "b": -1e-20}).as_model(), out, "linear"
    )
    model = load_model(spark, path)
    df = spark.sql("SELECT 1e20 AS b, 'x' AS c, 3 AS a")
    assert predict(model, df).first().pred == pytest.approx(3.5)
    with pytest.raises(MissingInputError, match="lacks required columns: b"):
        predict(model, df.drop("b"))
    with pytest.raises(MissingInputError, match="no saved model"):
        load_model(spark, f"{out}/best_model_other")


def test_cli_writes_report_output(spark, awkward_dir, out):
    assert "series_coverage" in build_parser().format_help()
    assert main(["series_coverage", awkward_dir, out]) == 0
    actual = spark.read.parquet(f"{out}/series_coverage")
    assert_tables_equal(actual, run_reference_sql(awkward_dir, "series_coverage"))
