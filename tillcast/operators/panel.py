"""Joining the three inputs into one panel and imputing its missing covariates."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit

from tillcast.columns import COVARIATES, SALES_KEY, SERIES_KEY, STORE_WEEK_KEY
from tillcast.functions.cleaning import merge_flags
from tillcast.operators.quantiles import exact_quantiles
from tillcast.operators.skew import (
    colocated_join,
    fits_broadcast,
    find_hot_keys,
    hot_rows,
    join_on,
    skew_join,
    thinned,
)
from tillcast.sources.storage import materialize, small_table
from tillcast.sources.tables import Inputs

HOLIDAY_FLAG_TYPES = {"is_holiday": "int"}
COVARIATE_TYPES = dict.fromkeys(COVARIATES, "double")
HOT_READINGS_THRESHOLD = 1_000
MEDIAN_SCHEMA = "covariate string, n_values bigint, n_missing bigint, fill_value double"


class Median(NamedTuple):
    """A covariate's non-null and null counts in the panel, and its imputation value."""

    covariate: str
    n_values: int = 0
    n_missing: int = 0
    fill_value: float = 0.0


def ensure_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add any optional columns missing from `df` as nulls of the given types."""
    missing = [name for name in types if name not in df.columns]
    return df.withColumns({name: lit(None).cast(types[name]) for name in missing})


def _suffix_shared_columns(
    left: DataFrame, right: DataFrame, keys: tuple[str, ...]
) -> tuple[DataFrame, DataFrame]:
    """Add `_x` and `_y` suffixes to the non-key columns present on both sides of a join."""
    shared = [
        name for name in left.columns if name in right.columns and name not in keys
    ]
    return (
        left.withColumnsRenamed({name: f"{name}_x" for name in shared}),
        right.withColumnsRenamed({name: f"{name}_y" for name in shared}),
    )


class SkewProxies(NamedTuple):
    """Proxies for the sales, the covariate readings and their join, used to detect hot keys.

    `readings` holds only the hot keys; `all_readings` is set if the readings are too large to
    broadcast.
    """

    sales: DataFrame | None = None
    readings: DataFrame | None = None
    panel: DataFrame | None = None
    all_readings: DataFrame | None = None


NO_SKEW_PROXIES = SkewProxies()


def _hot_readings_threshold(spark: SparkSession) -> int:
    return min(HOT_READINGS_THRESHOLD, hot_rows(spark))


def find_hot_readings(covariates: DataFrame) -> DataFrame:
    """Return a skew proxy for the readings that holds only their hot (store, date) keys."""
    threshold = _hot_readings_threshold(covariates.sparkSession)
    empty_df = covariates.selectExpr(*STORE_WEEK_KEY, "1L").limit(0)
    return (find_hot_keys(covariates, STORE_WEEK_KEY, threshold) or empty_df).toDF(
        *STORE_WEEK_KEY, "_stands_for"
    )


def build_skew_proxies(
    sales: DataFrame, covariates: DataFrame, hot_readings: DataFrame | None = None
) -> SkewProxies:
    """Build proxies in one pass per input, so later steps need no scan or join to find hot keys.

    The panel proxy is the sales rows, weighted by their join fan-out from `hot_readings`.
    """
    sampled_readings = None
    if not (hot_readings or fits_broadcast(covariates)):
        threshold = _hot_readings_threshold(covariates.sparkSession)
        sampled_readings = materialize(
            thinned(covariates.select(*STORE_WEEK_KEY), threshold)
        )
    hot_readings = hot_readings or find_hot_readings(sampled_readings or covariates)
    panel_proxy = join_on(
        sales.select(*SALES_KEY), broadcast(hot_readings), STORE_WEEK_KEY, "left", True
    )
    panel_proxy = panel_proxy.fillna(1, ["_stands_for"]).withColumn(
        "_readings", col("_stands_for")
    )
    if not fits_broadcast(covariates):
        panel_proxy = materialize(thinned(panel_proxy))
    sales_proxy = panel_proxy.withColumn(
        "_stands_for", expr("_stands_for div _readings")
    )
    return SkewProxies(sales_proxy, hot_readings, panel_proxy, sampled_readings)


def find_hot_stores(outlines: SkewProxies) -> DataFrame | None:
    """Return the stores with a series too long for one task or very many readings, or None."""
    hot_series = find_hot_keys(outlines.panel.dropna(), SERIES_KEY)
    hot_reading_stores = find_hot_keys(outlines.all_readings.dropna(), ["store_id"])
    store_dfs = [
        hot.select("store_id") for hot in (hot_series, hot_reading_stores) if hot
    ]
    return reduce(DataFrame.union, store_dfs) if store_dfs else None


def join_covariates(
    sales: DataFrame,
    covariates: DataFrame,
    outlines: SkewProxies = NO_SKEW_PROXIES,
    keys: tuple[str, ...] = STORE_WEEK_KEY,
    bundled: bool = False,
) -> DataFrame:
    """Left join sales to covariates on store and date, producing one row per matching reading.

    The join is null-safe. A week is a holiday if either side flags it. `bundled` selects
    `colocated_join`, which requires non-null sales keys and the stores from `find_hot_stores` to
    be excluded from both sides.
    """
    left = ensure_columns(sales.drop("received_at"), HOLIDAY_FLAG_TYPES)
    right = ensure_columns(
        covariates.drop("received_at"), HOLIDAY_FLAG_TYPES | COVARIATE_TYPES
    )
    sides = _suffix_shared_columns(left, right, keys)
    if bundled:
        joined = colocated_join(*sides, keys, "dept_id", outlines.sales)
    else:
        joined = skew_join(
            *sides,
            keys,
            match_nulls=True,
            outline=outlines.sales,
            right_outline=outlines.readings,
        )
    flags = ("is_holiday_x", "is_holiday_y")
    return joined.withColumn("is_holiday", merge_flags(*flags)).drop(*flags)


def join_stores(
    df: DataFrame,
    stores: DataFrame,
    how: str = "left",
    outline: DataFrame | None = None,
) -> DataFrame:
    """Join store attributes. With the default left join, unmatched stores get nulls."""
    key = ("store_id",)
    return skew_join(
        *_suffix_shared_columns(df, stores, key),
        key,
        how,
        unique="right",
        outline=outline,
    )


def join_inputs(inputs: Inputs, outlines: SkewProxies = NO_SKEW_PROXIES) -> DataFrame:
    """Build the panel by joining every sales row to its covariates and store attributes."""
    sales, covariates, stores = inputs
    if outlines is NO_SKEW_PROXIES and not fits_broadcast(stores):
        outlines = build_skew_proxies(sales, covariates)
    return join_stores(
        join_covariates(sales, covariates, outlines), stores, outline=outlines.panel
    )


def weighted_readings(
    sales: DataFrame, covariates: DataFrame, outlines: SkewProxies = NO_SKEW_PROXIES
) -> DataFrame:
    """Return the panel's covariates, with each row representing `weight` panel rows.

    Sales are pre-aggregated by store and date to avoid a many-to-many join on duplicate keys.
    """
    counts = sales.groupBy(*STORE_WEEK_KEY).agg(count("*").alias("weight"))
    readings = ensure_columns(covariates, COVARIATE_TYPES).select(
        *STORE_WEEK_KEY, *COVARIATES
    )
    return skew_join(
        counts,
        readings,
        STORE_WEEK_KEY,
        unique="left",
        match_nulls=True,
        right_outline=outlines.readings,
    )


def column_medians(
    sales: DataFrame, covariates: DataFrame, outlines: SkewProxies = NO_SKEW_PROXIES
) -> list[Median]:
    """Compute the exact median of each covariate over the panel, or 0 if it has no values."""
    histogram = materialize(
        weighted_readings(sales, covariates, outlines)
        .unpivot("weight", list(COVARIATES), "covariate", "value")
        .groupBy("covariate", "value")
        .agg(F.sum("weight").alias("weight"))
    )
    rows = exact_quantiles(
        histogram, ["covariate"], col("value"), [0.5], "weight"
    ).collect()
    medians = {
        name: Median(
            name, n_values, n_rows - n_values, quantiles[0] if n_values else 0.0
        )
        for name, n_rows, n_values, quantiles in rows
    }
    return [medians.get(name, Median(name)) for name in COVARIATES]


def medians_table(spark: SparkSession, medians: list[Median]) -> DataFrame:
    """Convert medians to a table for reporting or reuse in a later run."""
    return small_table(spark, medians, MEDIAN_SCHEMA)


def read_medians(table: DataFrame) -> list[Median]:
    """Read medians from a stored `medians_table`."""
    return [Median(*row) for row in table.collect()]


def impute(df: DataFrame, medians: list[Median]) -> DataFrame:
    """Fill missing covariates with their global medians, shared by all stores and dates."""
    return df.fillna({median.covariate: median.fill_value for median in medians})
