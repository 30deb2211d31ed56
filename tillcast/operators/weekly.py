"""Aggregations by date and by week.

Once a group is aggregated to one row per week, its size is bounded by its date range, regardless of
the input row count. Every window and array over a whole series in this library uses such a grid.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lead, lit, sequence, when

from tillcast.columns import LABEL
from tillcast.functions.calendar import week_end, week_number
from tillcast.functions.cleaning import all_not_null
from tillcast.functions.metrics import sales_totals
from tillcast.operators.skew import split_by_hot_keys, estimate_num_partitions


def date_totals(
    sales: DataFrame, by: Sequence[str] = (), value_col: str = LABEL
) -> DataFrame:
    """Return `n_rows` and `total` per group and reported date."""
    keys = [*by, "week_date"]
    return sales.filter(all_not_null(keys)).groupBy(*keys).agg(*sales_totals(value_col))


def filter_by_dates(df: DataFrame, dates: DataFrame) -> DataFrame:
    """Keep rows whose `week_date` is in the single-column DataFrame `dates`, matching nulls too.

    There are few distinct dates, so they are collected to the driver to allow predicate pushdown.
    """
    days = [
        day
        for (day,) in dates.toDF("day")
        .distinct()
        .selectExpr("unix_date(day)")
        .collect()
    ]
    in_list = ", ".join(
        f"date_from_unix_date({day})" for day in days if day is not None
    )
    return df.filter(
        f"week_date IN ({in_list or 'NULL'}) OR {None in days} AND week_date IS NULL"
    )


def with_week_number(sales: DataFrame, by: Sequence[str]) -> DataFrame:
    """Drop rows with a null group key or date and add the `week` number. Weeks end on Monday."""
    return sales.filter(all_not_null([*by, "week_date"])).withColumn(
        "week", week_number("week_date")
    )


def _week_totals(sales: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return `n_rows` and `total` per group and `week`, partitioned by group with bounded size.

    Map-side aggregation buffers a total for nearly every row a task reads. So when the input needs
    several waves of tasks, only hot groups are pre-aggregated; the rest aggregate after the shuffle.
    """
    keys = [*by, "week"]
    df = with_week_number(sales, by)
    weeks = df.groupBy(*keys).agg(*sales_totals(value_col))
    if not by:
        return weeks
    n_partitions = estimate_num_partitions(sales)
    if n_partitions <= sales.sparkSession.sparkContext.defaultParallelism:
        return weeks.repartition(n_partitions, *by)
    cold, hot = split_by_hot_keys(df.select(*keys, col(value_col).alias("total")), by)
    if hot is None:
        return (
            cold.repartition(n_partitions, *by)
            .groupBy(*keys)
            .agg(*sales_totals("total"))
        )
    hot_totals = hot.groupBy(*keys).agg(*sales_totals("total"))
    partials = cold.withColumn("n_rows", lit(1)).unionByName(hot_totals)
    _, total = sales_totals("total")
    return (
        partials.repartition(n_partitions, *by)
        .groupBy(*keys)
        .agg(F.sum("n_rows").alias("n_rows"), total)
    )


def weekly_grid(
    sales: DataFrame, by: Sequence[str] = (), value_col: str = LABEL
) -> DataFrame:
    """Return `n_rows` and `total` for every `week_end` in a group's date range, zero-filling gaps.

    `t` is the zero-based week index within the group and `n_weeks` is its week count. Each week is
    exploded to fill the gap after it, which avoids a calendar join and keeps the result partitioned
    by group. Every downstream window re-sorts these partitions, so their number scales with the
    input while their size stays bounded.
    """
    weeks = _week_totals(sales, by, value_col)
    window = Window.partitionBy(*by).orderBy("week")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    spans = weeks.withColumns(
        {
            "first": F.min("week").over(full_window),
            "last": F.max("week").over(full_window),
            "until": coalesce(lead("week").over(window) - 1, "week"),
        }
    )
    grid_week = col("slot")
    is_reported = grid_week == col("week")
    return spans.withColumn("slot", explode(sequence("week", "until"))).select(
        *by,
        week_end(grid_week).alias("week_end"),
        when(is_reported, col("n_rows")).otherwise(0).alias("n_rows"),
        when(is_reported, col("total")).otherwise(0.0).alias("total"),
        (grid_week - col("first")).alias("t"),
        (col("last") - col("first") + 1).alias("n_weeks"),
    )
