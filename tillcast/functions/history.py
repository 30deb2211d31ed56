"""Lag and rolling features shared by training, forecasting and streaming."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, sqrt, try_divide

from tillcast.columns import LAGS, WINDOWS


def history_columns(
    lag_fn: Callable[[int], Column],
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
) -> dict[str, Column]:
    """Build lag and rolling features, where `lag_fn(k)` returns the value k rows earlier.

    Any window containing a null evaluates to null. Values are centred on the latest value before
    summing, for numerical stability and so that a constant window has a standard deviation of
    exactly 0.
    """
    means, stddevs = {}, {}
    latest = lag_fn(1)
    total = lit(0.0)
    sum_squares = lit(0.0)
    for size in range(1, max(windows, default=0) + 1):
        delta = lag_fn(size) - latest
        total = total + delta
        sum_squares = sum_squares + delta * delta
        if size in windows:
            variance = try_divide(sum_squares - total * total / size, lit(size - 1))
            means[f"rolling_mean_{size}"] = latest + total / size
            stddevs[f"rolling_std_{size}"] = sqrt(variance)
    return {f"lag_{lag}": lag_fn(lag) for lag in lags} | means | stddevs


def next_row_columns(recent_values: Column) -> dict[str, Column]:
    """Build features for the next row of a series from an array of its values, newest first."""
    return history_columns(lambda lag: get(recent_values, lag - 1))
