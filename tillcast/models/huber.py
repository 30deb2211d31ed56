"""Linear regression with Huber loss, fitted by iteratively reweighted least squares (IRLS).

Unlike Spark ML's Huber regression, which estimates its own scale, this takes a fixed threshold.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from tillcast.columns import FEATURES, LABEL
from tillcast.errors import TrainingFailedError
from tillcast.models.linear import LinearFit, solve
from tillcast.models.matrices import as_values, by_column, in_lots
from tillcast.models.moments import Moments
from tillcast.sources.storage import cached

# Convergence threshold on the relative decrease in loss per iteration.
TOLERANCE = 1e-6
MAX_ITERATIONS = 500


class HuberFit(NamedTuple):
    """The fitted model, its initial and final mean loss, and the number of passes over the data."""

    fit: LinearFit
    start_loss: float
    loss: float
    passes: int


def _to_matrix_blocks(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pack rows into binary matrix blocks to avoid converting every value on each iteration."""

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in in_lots(batches, 1):
            yield pa.record_batch({"matrix": [by_column(chunk).tobytes()]})

    return train.select(as_values(columns)).mapInArrow(pack_batches, "matrix binary")


def _inlier_outlier_moments(
    blocks: DataFrame, columns: Sequence[str], fit: LinearFit, delta: float
) -> list[Moments]:
    """Return the moments of inliers (|residual| <= `delta`) and the weighted moments of outliers."""
    coefficients = np.array(
        [*(fit.weights.get(name, 0.0) for name in columns[:-1]), -1.0]
    )

    def compute_block_moments(block: Row) -> list[Moments]:
        values = np.frombuffer(block.matrix).reshape(len(columns), -1)
        abs_residuals = np.abs(coefficients @ values + fit.intercept)
        weights = delta / np.maximum(abs_residuals, delta)
        is_outlier = abs_residuals > delta
        return [
            (
                Moments.of(columns, values.compress(mask, axis=1).T, weights[mask])
                if mask.any()
                else Moments.empty(columns)
            )
            for mask in (~is_outlier, is_outlier)
        ]

    return blocks.rdd.map(compute_block_moments).reduce(
        lambda left, right: [a + b for a, b in zip(left, right)]
    )


def fit_huber(
    train: DataFrame,
    initial_fit: LinearFit,
    delta: float,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> HuberFit:
    """Refine `initial_fit` until the Huber loss (quadratic up to `delta`, then linear) converges.

    Each outlier is weighted by delta / |residual|, so its weighted squared error is
    delta * |residual|. A single pass therefore yields both the current loss and the next model,
    whose loss is never higher.
    """
    if delta == 0:
        return HuberFit(initial_fit, 0.0, 0.0, 0)
    fit = initial_fit
    history = []
    columns = [*features, label]
    with cached(_to_matrix_blocks(train, columns)) as blocks:
        while len(history) < MAX_ITERATIONS:
            inliers, outliers = _inlier_outlier_moments(blocks, columns, fit, delta)
            outlier_loss = (
                fit.squared_error(outliers, label) - outliers.rows * delta**2 / 2
            )
            loss = (fit.squared_error(inliers, label) / 2 + outlier_loss) / (
                inliers.rows + outliers.rows
            )
            history.append((loss, fit))
            if len(history) > 1 and history[-2][0] - loss <= TOLERANCE * loss:
                best_loss, best_fit = min(history, key=lambda step: step[0])
                return HuberFit(best_fit, history[0][0], best_loss, len(history))
            fit = solve(inliers + outliers, features, label)
    raise TrainingFailedError(
        f"the robust fit did not settle in {MAX_ITERATIONS} passes"
    )
