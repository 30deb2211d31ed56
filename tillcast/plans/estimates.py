"""Quantiles and distinct counts from mergeable sketches, in one pass and bounded memory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    format_string,
    lit,
    month,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    xxhash64,
)

from tillcast.columns import COVARIATES, LABEL, SALES_KEY, SERIES_KEY
from tillcast.functions.cleaning import all_not_null
from tillcast.functions.metrics import prediction_error
from tillcast.functions.reshape import unpivot_cases
from tillcast.operators.panel import join_covariates
from tillcast.operators.quantiles import SKETCH_ACCURACY, approx_percentiles
from tillcast.plans.holdout import linear_forecast
from tillcast.sources.layouts import READINGS, SALES
from tillcast.sources.tables import read_sales, read_tables

# A sketch keeps 2 ** SKETCH_BITS hashes: exact up to that count, with 0.8% standard error beyond.
SKETCH_BITS = 14


def approx_covariate_medians(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the four covariate medians used for imputation, when exact ones are too expensive."""
    panel = join_covariates(*read_tables(spark, input_dir, SALES, READINGS))
    estimates = {
        name: {
            "n_values": count(name),
            "fill_value": coalesce(
                percentile_approx(name, 0.5, SKETCH_ACCURACY), lit(0.0)
            ),
        }
        for name in COVARIATES
    }
    return panel.select(unpivot_cases("covariate", estimates))


def approx_sales_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate percentiles of the weekly sales amounts in each department."""
    sales = read_sales(spark, input_dir).filter("dept_id IS NOT NULL")
    amounts = sales.select("dept_id", col(LABEL).alias("amount"))
    return approx_percentiles(amounts, ["dept_id"], "amount", (5, 25, 50, 75, 95, 99))


def approx_error_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the linear model's median and tail absolute errors for each holdout date."""
    errors = linear_forecast(spark, input_dir).withColumn(
        "abs_error", F.abs(prediction_error())
    )
    estimates = approx_percentiles(errors, ["week_date"], "abs_error", (50, 90, 99))
    return estimates.withColumnRenamed("n_values", "n_rows")


def approx_active_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct counts of active stores and series per month, per year and overall.

    Sketches are built once per month and merged for longer periods. A theta sketch retains the
    smallest hashes, so row order and duplicates do not affect the estimates.
    """
    monthly_sketches = (
        read_sales(spark, input_dir)
        .filter(all_not_null(SALES_KEY))
        .groupBy(trunc("week_date", "month").alias("month"))
        .agg(
            count("*").alias("n_rows"),
            theta_sketch_agg("store_id", SKETCH_BITS).alias("n_stores"),
            theta_sketch_agg(xxhash64(*SERIES_KEY), SKETCH_BITS).alias("n_series"),
        )
    )
    year = format_string("%04d", F.year("month"))
    periods = array(format_string("%s-%02d", year, month("month")), year, lit("all"))

    def approx_distinct(sketch_col: str) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketch_col, SKETCH_BITS)).alias(
            sketch_col
        )

    return (
        monthly_sketches.withColumn("period_name", explode(periods))
        .groupBy("period_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            approx_distinct("n_stores"),
            approx_distinct("n_series"),
        )
    )
