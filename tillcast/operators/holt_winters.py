"""Additive Holt-Winters smoothing, as a fold over each series' weekly totals inside the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    date_add,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from tillcast.columns import WEEKS_PER_YEAR


def holt_winters(
    grid: DataFrame,
    by: Sequence[str],
    horizon: int,
    period: int = WEEKS_PER_YEAR,
    level_rate: float = 0.3,
    slope_rate: float = 0.05,
    season_rate: float = 0.2,
) -> DataFrame:
    """Forecast each group spanning at least two periods: one `pred` per `horizon` and `week_end`.

    The first period initializes the level and seasonal components, and the second the trend slope.
    """

    def period_mean(start: int) -> Column:
        totals = F.slice("totals", start, period)
        return aggregate(totals, lit(0.0), lambda acc, x: acc + x) / period

    def make_state(level: Column, slope: Column, season: Column) -> Column:
        return struct(
            level.alias("level"), slope.alias("slope"), season.alias("season")
        )

    def smooth(rate: float, new: Column, old: Column) -> Column:
        return rate * new + (1 - rate) * old

    def update_state(state: Column, total: Column) -> Column:
        prev_seasonal = state["season"][0]
        level = smooth(
            level_rate, total - prev_seasonal, state["level"] + state["slope"]
        )
        slope = smooth(slope_rate, level - state["level"], state["slope"])
        seasonal = smooth(season_rate, total - level, prev_seasonal)
        return make_state(
            level, slope, concat(F.slice(state["season"], 2, period), array(seasonal))
        )

    level = col("level")
    initial_state = make_state(
        level,
        (period_mean(period + 1) - level) / period,
        transform(F.slice("totals", 1, period), lambda total: total - level),
    )
    final_state = aggregate(
        F.slice("totals", period + 1, size("totals")), initial_state, update_state
    )

    def build_forecasts(state: Column) -> Column:
        def forecast_step(step: Column) -> Column:
            pred = (
                state["level"]
                + step * state["slope"]
                + state["season"][(step - 1) % period]
            )
            date = date_add("last_week", step * 7)
            return struct(
                step.alias("horizon"), date.alias("week_end"), pred.alias("pred")
            )

        return transform(sequence(lit(1), lit(horizon)), forecast_step)

    ordered_totals = sort_array(collect_list(struct("t", "total")))["total"]
    return (
        grid.filter(col("n_weeks") >= 2 * period)
        .groupBy(*by)
        .agg(ordered_totals.alias("totals"), F.max("week_end").alias("last_week"))
        .withColumn("level", period_mean(1))
        .select(*by, "last_week", final_state.alias("last"))
        .select(*by, inline(build_forecasts(col("last"))))
    )
