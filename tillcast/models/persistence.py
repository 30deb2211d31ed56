"""Saving, loading and applying fitted models.

A model is a Spark ML pipeline whose first stage reads all its features and which adds `pred`.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tillcast.errors import MissingInputError
from tillcast.models.moments import Moments
from tillcast.operators.panel import MEDIAN_SCHEMA, Median
from tillcast.sources.storage import (
    exists,
    move,
    next_version,
    small_table,
    write_table,
)
from tillcast.sources.tables import require_columns

MODEL_METADATA_SCHEMA = (
    f"name string, rmse double, medians array<struct<{MEDIAN_SCHEMA}>>"
)


class BestModel(NamedTuple):
    """A saved model with its name, test RMSE and the medians used to impute its features."""

    model: PipelineModel
    name: str
    rmse: float | None
    medians: list[Median]


def model_path(base_dir: str, name: str) -> str:
    """Return the path of the best model called `name`."""
    return f"{base_dir}/best_model_{name}"


def save_best_model(
    model: PipelineModel,
    base_dir: str,
    name: str,
    rmse: float | None = None,
    medians: list[Median] | None = None,
    rivals: Iterable[str] = (),
) -> str:
    """Save a model as `best_model_<name>` and return its path.

    The model is fully written to a staging directory before it replaces the previous version and
    any models named in `rivals`, which are archived under `earlier_models`. Pass `medians` to make
    it loadable as a `BestModel`.
    """
    spark = SparkSession.active()
    archive_dir = f"{base_dir}/earlier_models"
    version_dir = f"{archive_dir}/v{next_version(spark, archive_dir)}"
    model.save(f"{version_dir}/incoming")
    if medians is not None:
        metadata = small_table(
            spark,
            [(name, rmse, [median._asdict() for median in medians])],
            MODEL_METADATA_SCHEMA,
        )
        write_table(metadata, f"{version_dir}/incoming/card")
    for previous_name in {name, *rivals}:
        if exists(spark, f"{model_path(base_dir, previous_name)}/metadata"):
            move(
                spark,
                model_path(base_dir, previous_name),
                model_path(version_dir, previous_name),
            )
    move(spark, f"{version_dir}/incoming", model_path(base_dir, name))
    return model_path(base_dir, name)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load any saved model."""
    if not exists(spark, f"{path}/metadata"):
        raise MissingInputError(f"no saved model in {path}")
    return PipelineModel.load(path)


def load_best_model(spark: SparkSession, path: str) -> BestModel:
    """Load a model with the metadata needed to score raw inputs."""
    model = load_model(spark, path)
    if not exists(spark, f"{path}/card"):
        raise MissingInputError(
            f"the model in {path} was saved without its fill values"
        )
    name, rmse, medians = spark.read.parquet(f"{path}/card").first()
    return BestModel(model, name, rmse, [Median(*median) for median in medians])


def predict(model: PipelineModel, df: DataFrame, output_col: str = "pred") -> DataFrame:
    """Add predictions as `output_col`. Features are resolved by name, in any order."""
    require_columns(df, model.stages[0].getInputCols(), "the table to score")
    return (
        model.transform(df)
        .select(*df.columns, "pred")
        .withColumnRenamed("pred", output_col)
    )


def moments_table(spark: SparkSession, moments: Moments) -> DataFrame:
    """Convert moments to a one-row table, for refitting a linear model without the source rows."""
    schema = "columns array<string>, packed array<double>"
    return small_table(spark, [(moments.columns, moments.pack())], schema)


def read_moments(table: DataFrame) -> Moments:
    """Read moments from a stored `moments_table`."""
    return Moments.unpack(*table.select("columns", "packed").first())
