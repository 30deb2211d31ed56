"""Linear model evaluation: baselines, error analysis, backtesting and prediction intervals."""

from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tillcast.columns import (
    FEATURES,
    LABEL,
    PANEL_ROW,
    ROW_IDS,
    SERIES_KEY,
    STORE_WEEK_KEY,
)
from tillcast.functions.metrics import (
    prediction_error,
    error_metrics,
    rmse,
    scored_totals,
)
from tillcast.functions.reshape import unpivot_cases
from tillcast.models.linear import solve
from tillcast.models.moments import compute_moments_by
from tillcast.operators.ordering import asc_nulls_last, top_rows
from tillcast.operators.panel import ensure_columns
from tillcast.operators.quantiles import exact_quantiles, overall_quantiles
from tillcast.operators.skew import skew_join
from tillcast.operators.split import date_literal
from tillcast.plans.holdout import linear_forecast, fit_linear_holdout
from tillcast.plans.preparation import build_split, read_split
from tillcast.session import run_concurrently
from tillcast.sources.storage import materialize, small_table
from tillcast.sources.tables import read_inputs

NAIVE_FEATURES = (
    "lag_1",
    "lag_52",
    "rolling_mean_3",
    "rolling_mean_7",
    "rolling_mean_13",
)
FOLD_EDGES = (0.5, 0.6, 0.7, 0.8, 0.9, 1.0)
FOLD_SCHEMA = "fold int, cutoff_date date, end_date date, train_rows bigint, test_rows bigint, rmse double"
INTERVAL = (0.05, 0.95)
MIN_SERIES_RESIDUALS = 20


def naive_baseline_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score naive baselines on the holdout set, as a benchmark for models.

    Each baseline predicts the training mean, or one of the row's own lags or rolling means.
    """
    split = read_split(spark, input_dir)
    test = split.test.withColumn("train_mean", split.train.agg(avg(LABEL)).scalar())
    scores = (
        struct(
            lit(name).alias("baseline"),
            count("*").alias("test_rows"),
            *error_metrics(name),
        )
        for name in ("train_mean", *NAIVE_FEATURES)
    )
    return test.select(inline(array(*scores)))


def forecast_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum actual and predicted holdout sales per date at the chain, format and store levels.

    `grain` is the aggregation level and `member` the entity in it. All levels have the same totals.
    """
    inputs = read_inputs(spark, input_dir)
    scored = fit_linear_holdout(build_split(inputs)).scored
    stores = ensure_columns(inputs.stores, {"store_format": "string"})
    members_by_grain = {
        "chain": {"member": lit("all")},
        "format": {"member": col("store_format")},
        "store": {"member": col("store_id").cast("string")},
    }
    return (
        scored.groupBy(*STORE_WEEK_KEY)
        .agg(*scored_totals())
        .join(stores.select("store_id", "store_format"), "store_id")
        .select("*", unpivot_cases("grain", members_by_grain))
        .groupBy("grain", "member", "week_date")
        .agg(*(F.sum(name).alias(name) for name in ("n_rows", "actual", "predicted")))
    )


def rmse_by_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each series' holdout error with that of the naive last-value baseline."""
    scored = fit_linear_holdout(read_split(spark, input_dir)).scored
    return scored.groupBy(*SERIES_KEY).agg(
        count("*").alias("n_rows"), *error_metrics(), rmse("lag_1").alias("naive_rmse")
    )


def worst_forecast_misses(
    spark: SparkSession, input_dir: str, per_date: int = 10
) -> DataFrame:
    """List the largest absolute forecast errors for each holdout date."""
    errors = linear_forecast(spark, input_dir).withColumn("error", prediction_error())
    order = [F.abs("error").desc(), *asc_nulls_last(ROW_IDS)]
    top_errors = top_rows(errors, ["week_date"], order, per_date, "miss_rank")
    return top_errors.select("miss_rank", *errors.columns)


def rolling_origin_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest the linear model on five successive periods, with an expanding training window.

    Moments for all periods are computed in one pass; each fold trains on the sum of earlier ones.
    """
    split = read_split(spark, input_dir)
    if not split.timeline.rows:
        return small_table(spark, [], FOLD_SCHEMA)
    cutoffs = [split.timeline.cutoff(quantile) for quantile in FOLD_EDGES]
    period = sum(
        (col("week_date") > date_literal(cutoff)).cast("int") for cutoff in cutoffs
    )
    moments = compute_moments_by(split.table, [*FEATURES, LABEL], period)
    folds = []
    for fold, train in enumerate(
        accumulate(moments[i] for i in range(len(cutoffs) - 1)), start=1
    ):
        test = moments[fold]
        dates = cutoffs[fold - 1], cutoffs[fold]
        folds.append((fold, *dates, train.rows, test.rows, solve(train).rmse(test)))
    return small_table(spark, folds, FOLD_SCHEMA)


def prediction_intervals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add a 90% prediction interval to each holdout row, based on its series' training residuals.

    A series with too few training rows falls back to the global residual quantiles.
    """
    holdout = fit_linear_holdout(read_split(spark, input_dir))
    train = holdout.split.train
    residual = col(LABEL) - holdout.fit.pred

    def compute_by_series() -> DataFrame:
        quantiles = exact_quantiles(train, SERIES_KEY, residual, INTERVAL)
        return materialize(quantiles.filter(col("n_values") >= MIN_SERIES_RESIDUALS))

    compute_global = partial(overall_quantiles, train, residual, INTERVAL)
    series_quantiles, global_quantiles = run_concurrently(
        spark, [compute_by_series, compute_global]
    )
    margins = coalesce("quantiles", lit(global_quantiles).cast("array<double>"))
    scored = holdout.scored.select(*PANEL_ROW, "pred")
    return skew_join(scored, series_quantiles, SERIES_KEY, unique="right").select(
        *scored.columns,
        (col("pred") + margins[0]).alias("lower_bound"),
        (col("pred") + margins[1]).alias("upper_bound"),
        when(col("quantiles").isNull(), "global").otherwise("series").alias("basis"),
    )


def interval_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the empirical coverage of the 90% prediction intervals for each holdout date."""
    actual = col(LABEL)
    is_covered = actual.between(col("lower_bound"), col("upper_bound"))
    return (
        prediction_intervals(spark, input_dir)
        .groupBy("week_date")
        .agg(
            count("*").alias("n_rows"),
            count_if(actual < col("lower_bound")).alias("rows_below"),
            count_if(actual > col("upper_bound")).alias("rows_above"),
            avg(is_covered.cast("int")).alias("coverage"),
            avg(col("upper_bound") - col("lower_bound")).alias("mean_width"),
        )
    )
