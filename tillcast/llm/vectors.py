"""Selection of valid vectors from an embedding table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall


def select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return the distinct (`id`, `vector`) rows with a non-null id and a finite, non-zero vector.

    Single-precision vectors keep their type; all others are cast to double precision.
    """
    is_float32 = df.select(vector_col).dtypes[0][1] == "array<float>"
    vector = col(vector_col) if is_float32 else col(vector_col).cast("array<double>")
    vectors = df.select(col(id_col).cast("long").alias("id"), vector.alias("vector"))
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    is_nonzero = exists("vector", lambda x: x != 0)
    return vectors.filter(col("id").isNotNull() & is_finite & is_nonzero).distinct()
