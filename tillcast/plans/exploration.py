"""Exploratory analysis of features and sales, before any model is fitted."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    stddev_pop,
    try_divide,
    when,
)

from tillcast.columns import LABEL, LAGS, SERIES_KEY
from tillcast.functions.cleaning import all_not_null
from tillcast.functions.metrics import relative_change
from tillcast.functions.reshape import unpivot_cases
from tillcast.operators.features import with_history_features
from tillcast.operators.panel import join_covariates
from tillcast.plans.holdout import split_moments
from tillcast.plans.preparation import read_split
from tillcast.sources.layouts import READINGS, SALES
from tillcast.sources.storage import small_table
from tillcast.sources.tables import read_sales, read_tables

MIN_PAIRS = 3
DRIFT_SCHEMA = (
    "feature string, train_mean double, train_std double, test_mean double, test_std double, "
    "mean_shift double"
)


def feature_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each feature's mean shift from train to test, in training standard deviations.

    A large `mean_shift` indicates that the test distribution differs from the training one.
    """
    train, test = split_moments(read_split(spark, input_dir))

    def mean_shift(name: str) -> float | None:
        is_comparable = test.rows and train.varies(name)
        return (
            (test.mean(name) - train.mean(name)) / train.std(name)
            if is_comparable
            else None
        )

    rows = (
        (
            name,
            train.mean(name),
            train.std(name),
            test.mean(name),
            test.std(name),
            mean_shift(name),
        )
        for name in train.columns
    )
    return small_table(spark, rows, DRIFT_SCHEMA)


def feature_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Correlate the training features and label, to identify redundant and predictive features."""
    train, _ = split_moments(read_split(spark, input_dir))
    rows = ((a, b, train.correlation(a, b)) for a, b in combinations(train.columns, 2))
    return small_table(
        spark, rows, "feature_a string, feature_b string, correlation double"
    )


def series_autocorrelation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the autocorrelation of each sales series at each of the six lags.

    The correlation is null with fewer than three pairs or when either side is constant.
    """
    sales = read_sales(spark, input_dir).filter(all_not_null(SERIES_KEY))
    pairs = {
        lag: {
            "now": when(col(f"lag_{lag}").isNotNull(), col(LABEL)),
            "then": when(col(LABEL).isNotNull(), col(f"lag_{lag}")),
        }
        for lag in LAGS
    }
    has_variance = (F.min("now") < F.max("now")) & (F.min("then") < F.max("then"))
    # Spark's built-in `corr` fails on a constant series in ANSI mode.
    pearson_r = try_divide(
        covar_pop("now", "then"), stddev_pop("now") * stddev_pop("then")
    )
    correlation = when(has_variance & (count("now") >= MIN_PAIRS), pearson_r)
    return (
        with_history_features(sales, windows=())
        .select(*SERIES_KEY, unpivot_cases("lag_rows", pairs))
        .groupBy(*SERIES_KEY, "lag_rows")
        .agg(count("now").alias("n_pairs"), correlation.alias("correlation"))
    )


def holiday_uplift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each department's mean sales in holiday and non-holiday weeks.

    An `uplift` of 0.2 means that sales are 20% higher in holiday weeks.
    """
    sales, covariates = read_tables(spark, input_dir, SALES, READINGS)
    is_holiday = col("is_holiday") != 0
    return (
        join_covariates(sales.filter(all_not_null(["dept_id", LABEL])), covariates)
        .groupBy("dept_id")
        .agg(
            count_if(is_holiday).alias("holiday_rows"),
            count_if(~is_holiday).alias("other_rows"),
            avg(when(is_holiday, col(LABEL))).alias("holiday_mean"),
            avg(when(~is_holiday, col(LABEL))).alias("other_mean"),
        )
        .withColumn("uplift", relative_change("holiday_mean", "other_mean"))
    )
