"""Seasonal-trend decomposition that is robust to spikes and closed weeks.

Based on STL (Cleveland, Cleveland, McRae and Terpenning, 1990): alternately smooth the trend and
seasonal components, downweight weeks with large residuals, and repeat. The iterations are
sequential, so each series (one row per week) is smoothed with NumPy inside a single task.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tillcast.columns import WEEKS_PER_YEAR

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PASSES = 6
# A week's weight drops to zero at this multiple of the median absolute residual, as in STL.
CUTOFF = 6.0
# Residuals up to this fraction of a series' level are never treated as outliers.
NOISE_FLOOR = 1e-6


def _row_medians(rows: np.ndarray) -> np.ndarray:
    """Return each row's median, ignoring NaN. Much faster than `np.nanmedian` on small arrays."""
    ordered = np.sort(rows, axis=1)
    counts = np.count_nonzero(~np.isnan(rows), axis=1)
    row_idx = np.arange(len(rows))
    return (ordered[row_idx, (counts - 1) // 2] + ordered[row_idx, counts // 2]) / 2


def _running_median(values: np.ndarray, half_window: int) -> np.ndarray:
    padded = np.pad(values, half_window, constant_values=np.nan)
    medians = _row_medians(
        np.lib.stride_tricks.sliding_window_view(padded, 2 * half_window + 1)
    )
    valid_idx = np.flatnonzero(~np.isnan(medians))
    return np.interp(np.arange(len(values)), valid_idx, medians[valid_idx])


def _median_season(detrended: np.ndarray, period: int) -> np.ndarray:
    """Return each phase's median, adding its neighbours' median to break ties between two years."""
    padded = np.pad(detrended, (0, -len(detrended) % period), constant_values=np.nan)
    phases = padded.reshape(-1, period).T
    neighbours = phases[(np.arange(period)[:, None] + [-2, -1, 1, 2]) % period].reshape(
        period, -1
    )
    return np.nan_to_num(
        _row_medians(np.column_stack([phases, _row_medians(neighbours)]))
    )


def _fit_local_linear(
    values: np.ndarray, weights: np.ndarray, half_window: int, fallback: np.ndarray
) -> np.ndarray:
    """Fit a weighted local linear regression at each week, using `fallback` where data is sparse."""
    offsets = np.arange(-half_window, half_window + 1)
    tricube = (1 - np.abs(offsets / (half_window + 1)) ** 3) ** 3

    def moment(series: np.ndarray, power: int) -> np.ndarray:
        return np.correlate(series, tricube * offsets**power, "same")

    s0, s1, s2 = (moment(weights, power) for power in range(3))
    numerator = s2 * moment(weights * values, 0) - s1 * moment(weights * values, 1)
    determinant = s0 * s2 - s1**2
    return np.divide(
        numerator, determinant, out=fallback.copy(), where=determinant > s2
    )


def smooth_series(
    observed: np.ndarray, is_reported: np.ndarray, period: int, passes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the trend, seasonal component and final robustness weight for each week of a series."""
    phase = np.arange(len(observed)) % period
    masked = np.where(is_reported, observed, np.nan)
    observed = np.nan_to_num(masked)
    trend = _running_median(masked, period // 2)
    seasonal = _median_season(masked - trend, period)
    min_scale = NOISE_FLOOR * max(np.abs(trend).max(), 1.0)

    for _ in range(passes):
        residual = masked - trend - seasonal[phase]
        # With few years of data, seasonality absorbs some noise; year-on-year changes retain it all.
        yoy_changes = (residual - np.roll(residual, period)) / np.sqrt(2)
        scale = np.fmax.reduce(
            _row_medians(np.abs([residual, yoy_changes])), initial=min_scale
        )
        weights = np.fmax(1 - (residual / (CUTOFF * scale)) ** 2, 0) ** 2

        trend = _fit_local_linear(
            observed - seasonal[phase], weights, 3 * period // 4, trend
        )
        phase_weights = np.bincount(phase, weights)
        weighted_sums = np.bincount(phase, weights * (observed - trend))
        seasonal = np.divide(
            weighted_sums, phase_weights, out=seasonal, where=phase_weights > 0
        )
        trend = trend + seasonal.mean()
        seasonal = seasonal - seasonal.mean()
    return trend, seasonal[phase], weights


def robust_decompose(
    grid: DataFrame,
    by: Sequence[str],
    period: int = WEEKS_PER_YEAR,
    passes: int = PASSES,
) -> DataFrame:
    """Return `observed`, `trend`, `seasonal`, `residual` and `weight` per group and `week_end`.

    The weight ranges from 1 for a well-fitted week to 0 for an outlier or a week without rows.
    Groups shorter than two periods keep their rows, with nulls in the computed columns.
    """
    weeks = grid.select(*by, "week_end", "total", "n_rows").withColumnRenamed(
        "total", "observed"
    )
    new_cols = ("trend", "seasonal", "residual", "weight")

    def decompose(series: pa.Table) -> pa.Table:
        series = series.sort_by("week_end")
        observed = series["observed"].to_numpy()
        is_reported = (series["n_rows"].to_numpy() > 0) & np.isfinite(observed)
        components = [pa.nulls(len(observed), pa.float64())] * len(new_cols)
        if len(observed) >= 2 * period and is_reported.any():
            trend, seasonal, weight = smooth_series(
                observed, is_reported, period, passes
            )
            components = [trend, seasonal, observed - trend - seasonal, weight]
        passthrough = series.drop_columns("n_rows")
        return pa.table(
            [*passthrough.columns, *components], [*passthrough.column_names, *new_cols]
        )

    schema = ", ".join(
        [weeks.drop("n_rows").schema.toDDL(), *(f"{c} double" for c in new_cols)]
    )
    return weeks.groupBy(*by).applyInArrow(decompose, schema)
