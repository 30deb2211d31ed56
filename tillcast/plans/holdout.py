"""Fit a global model across all series and make one-step-ahead predictions on the holdout set."""

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit

from tillcast.columns import FEATURES, LABEL, PANEL_ROW
from tillcast.functions.metrics import rmse
from tillcast.models.contest import standard_candidates
from tillcast.models.linear import LinearFit, solve
from tillcast.models.moments import Moments, compute_moments_by
from tillcast.models.persistence import load_model, predict, save_best_model
from tillcast.models.trees import (
    SIZES,
    TREES,
    TreeSizes,
    boosted_trees,
    histogram_boosting,
    random_forest,
)
from tillcast.operators.split import Split, split_by_time
from tillcast.plans.preparation import build_split, read_split
from tillcast.session import run_concurrently, limit_codegen_method_size
from tillcast.sources.storage import materialize, output_folder, write_table
from tillcast.sources.tables import read_inputs, require_columns, require_paths

log = logging.getLogger(__name__)

BLEND_COLUMNS = ("pred_linear", "pred_forest", "pred_boosted", "pred_histogram")


def split_moments(split: Split) -> tuple[Moments, Moments]:
    """Compute feature and label moments for the train and test sets in a single pass."""
    moments = compute_moments_by(split.table, [*FEATURES, LABEL], split.in_train)
    return moments[True], moments[False]


class LinearHoldout(NamedTuple):
    """A train/test split, the least-squares model fit on its train set, and the test RMSE."""

    split: Split
    fit: LinearFit
    rmse: float | None

    @property
    def scored(self) -> DataFrame:
        """The test set with a `pred` column added."""
        return self.split.test.withColumn("pred", self.fit.pred)


def fit_linear_holdout(split: Split) -> LinearHoldout:
    """Fit the linear model on the train set and log its test RMSE."""
    train_moments, test_moments = split_moments(split)
    fit = solve(train_moments)
    log.info("model linear has test RMSE %s", fit.rmse(test_moments))
    return LinearHoldout(split, fit, fit.rmse(test_moments))


def linear_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the holdout weeks with a global least-squares model.

    Lag features in the test set use actual sales, and predictions are not clipped at 0.
    """
    return fit_linear_holdout(read_split(spark, input_dir)).scored.select(
        *PANEL_ROW, "pred"
    )


def _tree_forecast(
    split: Split,
    model: Callable[[int, TreeSizes], Estimator],
    trees: int,
    sizes: TreeSizes,
) -> DataFrame:
    if not split.test_rows:
        return split.test.select(*PANEL_ROW, lit(None).cast("double").alias("pred"))
    fitted_model = model(trees, sizes).fit(split.train)
    with limit_codegen_method_size(split.table.sparkSession):
        scored = materialize(
            predict(fitted_model, split.test).select(*PANEL_ROW, "pred")
        )
    log.info("model %s has test RMSE %s", model.__name__, scored.agg(rmse()).first()[0])
    return scored


def random_forest_forecast(
    spark: SparkSession, input_dir: str, trees: int = TREES, sizes: TreeSizes = SIZES
) -> DataFrame:
    """Predict the holdout weeks with a global random forest."""
    return _tree_forecast(read_split(spark, input_dir), random_forest, trees, sizes)


def boosted_trees_forecast(
    spark: SparkSession, input_dir: str, trees: int = TREES, sizes: TreeSizes = SIZES
) -> DataFrame:
    """Predict the holdout weeks with a global gradient-boosted tree model."""
    return _tree_forecast(read_split(spark, input_dir), boosted_trees, trees, sizes)


def histogram_boosting_forecast(
    spark: SparkSession, input_dir: str, trees: int = TREES, sizes: TreeSizes = SIZES
) -> DataFrame:
    """Predict the holdout weeks using boosting with a low learning rate and a minimum leaf size."""
    return _tree_forecast(
        read_split(spark, input_dir), histogram_boosting, trees, sizes
    )


def blended_forecast(
    spark: SparkSession, input_dir: str, trees: int = TREES, sizes: TreeSizes = SIZES
) -> DataFrame:
    """Return the holdout predictions of all four models, with their mean and spread (max - min).

    The mean often outperforms the individual models. A large spread flags rows where they disagree.
    """
    split = read_split(spark, input_dir)
    scored = split.test
    if split.test_rows:
        candidates = standard_candidates(trees, sizes).values()
        fit_tasks = (partial(estimator.fit, split.train) for estimator in candidates)
        for pred_col, model in zip(
            BLEND_COLUMNS, run_concurrently(spark, fit_tasks), strict=True
        ):
            scored = predict(model, scored, pred_col)
    else:
        scored = scored.withColumns(
            dict.fromkeys(BLEND_COLUMNS, lit(None).cast("double"))
        )
    return scored.select(
        *PANEL_ROW,
        *BLEND_COLUMNS,
        (sum(map(col, BLEND_COLUMNS)) / len(BLEND_COLUMNS)).alias("pred_blend"),
        (greatest(*BLEND_COLUMNS) - least(*BLEND_COLUMNS)).alias("spread"),
    )


def score_feature_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, *, model: str
) -> DataFrame:
    """Score the `feature_table` in `input_dir` with any saved model and write `predictions`."""
    path = f"{input_dir}/feature_table"
    require_paths(spark, [path])
    features = spark.read.parquet(path)
    require_columns(features, ["week_date"], path)
    scored = predict(load_model(spark, model), features)
    panel_cols = (name for name in PANEL_ROW if name in features.columns)
    predictions = scored.select(
        *panel_cols, split_by_time(features).subset.alias("subset"), "pred"
    )
    return write_table(predictions, f"{output_folder(spark, output_dir)}/predictions")


def saved_model_scoring(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the linear model, then reload it to score the full feature table."""
    folder = output_folder(spark, output_dir)
    split, fit, test_rmse = fit_linear_holdout(
        build_split(read_inputs(spark, input_dir), folder)
    )
    model_path = save_best_model(
        fit.as_model(), folder, "linear", test_rmse, split.medians
    )
    return score_feature_table(spark, folder, folder, model=model_path)
