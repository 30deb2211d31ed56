"""Huber regression makes multiple passes but converts its input rows only once."""

import pytest
from pyspark.sql.functions import col, udf

from tillcast.models.huber import fit_huber
from tillcast.models.linear import LinearFit


def test_huber_fit_reads_input_once_across_passes(spark):
    rows_read = spark.sparkContext.accumulator(0)

    @udf("double")
    def label_with_outliers(x):
        rows_read.add(1)
        return 2.0 * x + 500 * (x % 20 == 7)

    df = spark.range(200).select(
        col("id").alias("x"), label_with_outliers("id").alias("y")
    )
    huber = fit_huber(df, LinearFit(30.0, {"x": 1.5}), 1.0, ["x"], "y")
    assert huber.fit.weights["x"] == pytest.approx(2, abs=0.01)
    assert huber.passes > 2 and rows_read.value == 200
