"""Error metrics and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, sqrt, when

from tillcast.columns import LABEL

HALF_A_CENT = 0.005


def prediction_error(pred_col: str = "pred", label_col: str = LABEL) -> Column:
    """Return the predicted value minus the actual value."""
    return col(pred_col) - col(label_col)


def rmse(pred_col: str = "pred", label_col: str = LABEL) -> Column:
    """Return the root mean squared error as an aggregate expression."""
    return sqrt(avg(prediction_error(pred_col, label_col) ** 2))


def mae(pred_col: str = "pred", label_col: str = LABEL) -> Column:
    """Return the mean absolute error as an aggregate expression."""
    return avg(F.abs(prediction_error(pred_col, label_col)))


def error_metrics(pred_col: str = "pred", label_col: str = LABEL) -> list[Column]:
    """Return the `rmse`, `mae` and `bias` (mean error) aggregates."""
    return [
        rmse(pred_col, label_col).alias("rmse"),
        mae(pred_col, label_col).alias("mae"),
        avg(prediction_error(pred_col, label_col)).alias("bias"),
    ]


def scored_totals() -> list[Column]:
    """Return the `n_rows`, `actual` and `predicted` aggregates for scored rows."""
    return [
        count("*").alias("n_rows"),
        F.sum(LABEL).alias("actual"),
        F.sum("pred").alias("predicted"),
    ]


def pooled_rmse() -> Column:
    """Aggregate per-group `n_rows` and `rmse` into the overall RMSE."""
    return sqrt(F.sum(col("n_rows") * col("rmse") ** 2) / F.sum("n_rows"))


def sales_totals(value_col: str = LABEL) -> list[Column]:
    """Return the `n_rows` and `total` aggregates, treating null amounts as 0."""
    return [
        count("*").alias("n_rows"),
        coalesce(F.sum(value_col), lit(0.0)).alias("total"),
    ]


def relative_change(value_col: str, base_col: str) -> Column:
    """Return `value_col / base_col - 1`, or null if the base is null or at most half a cent."""
    return when(col(base_col) > HALF_A_CENT, col(value_col) / col(base_col) - 1)
