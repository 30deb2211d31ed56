"""Exact and approximate quantiles for groups of any size."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc_nulls_last,
    ceil,
    col,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    percentile,
    percentile_approx,
    when,
)

from tillcast.operators.ordering import write_sorted_files
from tillcast.operators.skew import hot_rows, join_on, split_by_hot_keys
from tillcast.sources.storage import materialize

# Multiplier for the hot key threshold, since a single value costs a task far less than a full row.
VALUES_PER_HOT_ROW = 10

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY, in any row order.
SKETCH_ACCURACY = 2_500


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: Column,
    probabilities: Sequence[float],
    weight_col: str | None = None,
) -> DataFrame:
    """Compute `n_rows`, non-null `n_values` and linearly interpolated `quantiles` per group.

    `weight_col` holds frequency weights. Spark's `percentile` keeps a group's values in one task,
    so it is used only for small groups; larger ones use a distributed sort.
    """
    weight = col(weight_col) if weight_col else lit(1).cast("bigint")
    values = df.select(*by, value.alias("_value"), weight.alias("_weight"))
    regular_df, hot_df = split_by_hot_keys(
        values, by, VALUES_PER_HOT_ROW * hot_rows(df.sparkSession)
    )
    quantiles = percentile("_value", list(probabilities), col("_weight"))
    result = regular_df.groupBy(*by).agg(
        *_count_aggregates(), quantiles.alias("quantiles")
    )
    if hot_df is None:
        return result
    return result.unionByName(_sort_based_quantiles(hot_df, by, probabilities))


def _count_aggregates() -> list[Column]:
    non_null_weight = when(col("_value").isNotNull(), col("_weight")).otherwise(0)
    return [F.sum("_weight").alias("n_rows"), F.sum(non_null_weight).alias("n_values")]


def _sort_based_quantiles(
    values: DataFrame, by: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Sort distinct values into files, and rank only within files that contain a target rank."""
    distinct = values.groupBy(*by, "_value").agg(F.sum("_weight").alias("_weight"))
    stored = write_sorted_files(distinct, [*by, "_value"])

    group_window = Window.partitionBy(*by)
    cumulative_count = F.sum("n_values").over(
        group_window.orderBy(asc_nulls_last("_least"))
    )
    file_stats = (
        stored.groupBy(*by, "_file")
        .agg(*_count_aggregates(), F.min("_value").alias("_least"))
        .select(
            *by,
            "_file",
            (cumulative_count - col("n_values")).alias("_start"),
            cumulative_count.alias("_end"),
            F.sum("n_rows").over(group_window).alias("n_rows"),
            F.sum("n_values").over(group_window).alias("n_values"),
        )
    )
    positions = [(col("n_values") - 1) * probability for probability in probabilities]
    in_range = (
        (ceil(pos) >= col("_start")) & (floor(pos) <= col("_end")) for pos in positions
    )
    file_stats = file_stats.filter(reduce(operator.or_, in_range, col("n_values") == 0))

    running_weight = F.sum("_weight").over(
        Window.partitionBy(*by, "_file").orderBy("_value")
    )
    is_not_null = col("_value").isNotNull()
    ranked = (
        join_on(stored, file_stats, [*by, "_file"], "inner", match_nulls=True)
        .withColumn("_weight", when(is_not_null, col("_weight")))
        .withColumn("_rank", col("_start") + running_weight - col("_weight"))
    )

    def interpolate(position: Column) -> Column:
        lower = F.max(when(col("_rank") <= floor(position), col("_value")))
        upper = F.max(when(col("_rank") <= ceil(position), col("_value")))
        return lower + (upper - lower) * (position - floor(position))

    quantiles = array(*map(interpolate, positions))
    return ranked.groupBy(*by, "n_rows", "n_values").agg(quantiles.alias("quantiles"))


def overall_quantiles(
    df: DataFrame, value: Column, probabilities: Sequence[float]
) -> list[float | None]:
    """Compute exact quantiles of an expression over a whole table; all None if it has no values.

    A sketch first bounds each quantile. Clamping values outside these intervals to an interval
    edge preserves the ranks inside them and leaves few distinct values, avoiding a full sort.
    """
    values = df.select(value.alias("value")).dropna()
    n_values = values.count()
    if not n_values:
        return [None] * len(probabilities)
    margin = 2 / SKETCH_ACCURACY + 2 / n_values
    edge_probs = [
        min(max(p + delta, 0.0), 1.0)
        for p in probabilities
        for delta in (-margin, margin)
    ]
    edges = values.approxQuantile("value", edge_probs, 1 / SKETCH_ACCURACY)

    bounds = zip(edges[::2], edges[1::2], strict=True)
    capped = (
        when(values.value >= low, least("value", lit(high))) for low, high in bounds
    )
    clamped = greatest(lit(min(edges)), *capped).alias("value")
    histogram = materialize(values.groupBy(clamped).count().withColumn("all", lit(0)))
    (row,) = exact_quantiles(
        histogram, ["all"], col("value"), probabilities, "count"
    ).collect()
    return row.quantiles


def approx_percentiles(
    df: DataFrame, by: Sequence[str], value: str, percents: Sequence[int]
) -> DataFrame:
    """Return `n_values` and the estimate per group and `pct`, using one mergeable sketch."""
    estimates = percentile_approx(
        value, [percent / 100 for percent in percents], SKETCH_ACCURACY
    )
    pairs = arrays_zip(lit(list(percents)).alias("pct"), value)
    return (
        df.filter(col(value).isNotNull())
        .groupBy(*by)
        .agg(count("*").alias("n_values"), estimates.alias(value))
        .select(*by, "n_values", inline(pairs))
        .select(*by, "pct", "n_values", value)
    )
