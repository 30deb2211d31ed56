"""Ordinary least squares that stays well defined on collinear features.

The features are always collinear: `rolling_mean_3` is the mean of three lags, and `dayofweek` is
often constant. Spark ML's solver then falls back to an iterative fit with arbitrary weights. This
module computes the exact minimum-norm solution instead.
"""

import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from tillcast.columns import FEATURES, LABEL
from tillcast.models.moments import Moments, compute_moments, partial_moments

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# With features scaled to unit norm, singular values below this fraction of the largest count as 0.
RANK_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model: an intercept and one weight per feature, in feature order."""

    intercept: float
    weights: dict[str, float]

    @property
    def sql(self) -> str:
        terms = (f"{weight!r}D * `{name}`" for name, weight in self.weights.items())
        return " + ".join([f"{self.intercept!r}D", *terms])

    @property
    def pred(self) -> Column:
        """The prediction as an expression over the feature columns."""
        return expr(self.sql)

    def effect(self, features: Mapping[str, Column]) -> Column:
        """Return the contribution of the given feature expressions to the prediction."""
        terms = (
            self.weights[name] * features[name]
            for name in features
            if name in self.weights
        )
        return sum(terms, lit(0.0))

    def squared_error(self, moments: Moments, label: str = LABEL) -> float:
        """Return the sum of squared errors over the rows summarized by `moments`."""
        terms = {**self.weights, label: -1.0}
        coefficients = [
            self.intercept,
            *(terms.get(name, 0.0) for name in moments.columns),
        ]
        return float(np.sum((moments.factor @ coefficients) ** 2))

    def rmse(self, moments: Moments, label: str = LABEL) -> float | None:
        """Return the root mean squared error, or None if `moments` has no rows."""
        if not moments.rows:
            return None
        return math.sqrt(self.squared_error(moments, label) / moments.rows)

    def as_model(self) -> PipelineModel:
        """Convert the fit to built-in Spark ML stages, which load and score without this package.

        As in the tree models, the first stage records the features and their order.
        """
        assembler = VectorAssembler(inputCols=list(self.weights), outputCol="features")
        scorer = SQLTransformer(statement=f"SELECT *, {self.sql} AS pred FROM __THIS__")
        return PipelineModel([assembler, scorer])


def solve(
    moments: Moments, features: Sequence[str] = FEATURES, label: str = LABEL
) -> LinearFit:
    """Solve least squares for minimum-norm unscaled weights. A fit on no rows predicts 0."""
    if not np.isfinite(moments.factor).all():
        raise ValueError("the training rows hold missing or infinite values")
    weights = dict.fromkeys(features, 0.0)
    varying = [name for name in features if moments.varies(name)]
    if varying:
        design = np.column_stack([moments.centered(name) for name in varying])
        weights.update(
            zip(varying, _solve_min_norm(design, moments.centered(label)).tolist())
        )
    mean_effect = sum(weights[name] * moments.mean(name) for name in varying)
    return LinearFit((moments.mean(label) or 0.0) - mean_effect, weights)


def _solve_min_norm(design: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the least-squares solution with the minimum norm in the original units.

    The rank is estimated on normalized columns so that it does not depend on feature scale.
    """
    norms = np.linalg.norm(design, axis=0)
    u, singular_values, vt = np.linalg.svd(design / norms)
    rank = int(np.sum(singular_values > RANK_TOLERANCE * singular_values[0]))
    vt = vt / norms
    solution = (target @ u[:, :rank] / singular_values[:rank]) @ vt[:rank]
    null_basis, _ = np.linalg.qr(vt[rank:].T)
    return solution - null_basis @ (null_basis.T @ solution)


def fit_linear(
    train: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL
) -> LinearFit:
    """Fit one model on all rows, in one pass and without a shuffle."""
    return solve(compute_moments(train, [*features, label]), features, label)


def fit_linear_by(
    train: DataFrame,
    key: str,
    features: Sequence[str],
    min_rows: int,
    label: str = LABEL,
) -> DataFrame:
    """Fit one model per value of `key` (numeric or string) with at least `min_rows` rows.

    Returns the key, `intercept` and one `weight_<feature>` column per feature. Only moments are
    shuffled, so large groups do not cause task skew.
    """
    columns = [*features, label]
    output_cols = [key, "intercept", *(f"weight_{name}" for name in features)]

    def fit_group(partials: pa.Table) -> pa.Table:
        moments = Moments.merge(columns, partials["moments"].to_numpy())
        fit = solve(moments, features, label)
        terms = ([term] for term in (fit.intercept, *fit.weights.values()))
        return pa.table([partials["group"][:1], *terms], output_cols).filter(
            [moments.rows >= min_rows]
        )

    key_type = dict(train.dtypes)[key]
    schema = ", ".join(
        [f"{key} {key_type}", *(f"{name} double" for name in output_cols[1:])]
    )
    groups = partial_moments(train, columns, col(key)).groupBy("group")
    return groups.applyInArrow(fit_group, schema)


class LeastSquares(Estimator):
    """Spark ML estimator that wraps `fit_linear`."""

    def __init__(self, features: Sequence[str] = FEATURES, label: str = LABEL) -> None:
        super().__init__()
        self.features, self.label = features, label

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        return fit_linear(dataset, self.features, self.label).as_model()
