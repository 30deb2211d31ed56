"""Sufficient statistics for least squares, whose size does not grow with the row count.

Each task reduces its rows to the triangular factor R of a QR decomposition, and factors merge by
being stacked and factored again (TSQR: Demmel, Grigori, Hoemmen and Langou, 2012). One pass then
supports any number of fits, and their errors, on any subset of the columns. Unlike a Gram matrix,
the factor retains enough precision to distinguish collinear features from highly correlated ones.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, spark_partition_id

from tillcast.sources.storage import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of partial results per group in a single merge.
FAN_IN = 256

# A column whose range is within this fraction of its magnitude varies only by floating-point error.
CONSTANT_TOLERANCE = 1e-13


@dataclass(frozen=True, eq=False)
class Moments:
    """Row count, column ranges and the R factor of the data with a leading intercept column."""

    columns: tuple[str, ...]
    rows: int
    low: np.ndarray
    high: np.ndarray
    factor: np.ndarray

    @classmethod
    def empty(cls, columns: Sequence[str]) -> "Moments":
        unbounded = np.full(len(columns), np.inf)
        return cls(
            tuple(columns), 0, unbounded, -unbounded, np.zeros((1, len(columns) + 1))
        )

    @classmethod
    def of(
        cls, columns: Sequence[str], values: np.ndarray, weights: np.ndarray
    ) -> "Moments":
        design = (
            np.column_stack([np.ones(len(values)), values]) * np.sqrt(weights)[:, None]
        )
        factor = np.linalg.qr(design, mode="r")
        return cls(
            tuple(columns), len(values), values.min(axis=0), values.max(axis=0), factor
        )

    @classmethod
    def unpack(cls, columns: Sequence[str], packed: Sequence[float]) -> "Moments":
        width = len(columns)
        rows, low, high, factor = np.split(
            np.array(packed, float), [1, 1 + width, 1 + 2 * width]
        )
        return cls(
            tuple(columns), int(rows[0]), low, high, factor.reshape(-1, width + 1)
        )

    @classmethod
    def merge(
        cls, columns: Sequence[str], packed: Iterable[Sequence[float]]
    ) -> "Moments":
        return sum(
            (cls.unpack(columns, partial) for partial in packed), cls.empty(columns)
        )

    def pack(self) -> list[float]:
        """Serialize to a flat array for storage in a Spark column."""
        return np.concatenate(
            [[self.rows], self.low, self.high, self.factor.ravel()]
        ).tolist()

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(
            self.columns,
            self.rows + other.rows,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            np.linalg.qr(np.vstack([self.factor, other.factor]), mode="r"),
        )

    def varies(self, name: str) -> bool:
        low = self.low[self.columns.index(name)]
        high = self.high[self.columns.index(name)]
        return bool(high - low > CONSTANT_TOLERANCE * max(abs(low), abs(high)))

    def mean(self, name: str) -> float | None:
        if not self.rows:
            return None
        return float(self.factor[0, 1 + self.columns.index(name)] / self.factor[0, 0])

    def centered(self, name: str) -> np.ndarray:
        """Return a compact form of the mean-centered column that preserves dot products."""
        return self.factor[1:, 1 + self.columns.index(name)] * self.varies(name)

    def std(self, name: str) -> float | None:
        """Return the sample standard deviation, or None with fewer than two rows."""
        if self.rows < 2:
            return None
        return float(np.linalg.norm(self.centered(name))) / math.sqrt(self.rows - 1)

    def correlation(self, first: str, second: str) -> float | None:
        """Return the Pearson correlation, or None unless both columns vary."""
        if not (self.varies(first) and self.varies(second)):
            return None
        a, b = self.centered(first), self.centered(second)
        return float(np.clip(a @ b / (np.linalg.norm(a) * np.linalg.norm(b)), -1, 1))


def partial_moments(
    df: DataFrame,
    columns: Sequence[str],
    group: Column,
    weight: Column | None = None,
    stored: bool = True,
) -> DataFrame:
    """Return partial aggregates as rows of `group` and packed `moments`, at most FAN_IN per group.

    Pass `stored=False` if `df` is not materialized. Getting its partition count would run its
    shuffles twice, so the per-task moments are materialized and counted instead.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        by_group: dict[int | str, Moments] = {}
        for batch in batches:
            groups = batch["group"].dictionary_encode()
            weights = np.asarray(batch["weight"])
            values = np.asarray(batch["values"].flatten()).reshape(-1, len(columns))
            for index, key in enumerate(groups.dictionary.to_pylist()):
                mask = np.asarray(groups.indices) == index
                partial = Moments.of(columns, values[mask], weights[mask])
                by_group[key] = by_group[key] + partial if key in by_group else partial
        if by_group:
            packed = [moments.pack() for moments in by_group.values()]
            keys = pa.array(list(by_group), groups.dictionary.type)
            yield pa.record_batch({"group": keys, "moments": packed})

    def merge_partials(partials: pa.Table) -> pa.Table:
        merged = Moments.merge(columns, partials["moments"].to_numpy())
        return partials.slice(0, 1).set_column(1, "moments", [[merged.pack()]])

    # A single array column transfers to Python in half the time of separate columns.
    input_df = df.select(
        group.alias("group"),
        (lit(1.0) if weight is None else weight).alias("weight"),
        array(*columns).cast("array<double>").alias("values"),
    )
    schema = f"group {dict(input_df.dtypes)['group']}, moments array<double>"
    partials = input_df.mapInArrow(summarize_partition, schema).withColumn(
        "part", spark_partition_id()
    )
    if stored:
        n_partitions = input_df.rdd.getNumPartitions()
    else:
        partials = materialize(partials)
        n_partitions = (partials.agg(F.max("part")).first()[0] or 0) + 1
    while n_partitions > FAN_IN:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        buckets = partials.withColumn("part", col("part") % n_partitions).groupBy(
            "group", "part"
        )
        partials = buckets.applyInArrow(merge_partials, f"{schema}, part int")
    return partials.drop("part")


def compute_moments_by(
    df: DataFrame,
    columns: Sequence[str],
    group: Column,
    weight: Column | None = None,
    stored: bool = True,
) -> dict[int, Moments]:
    """Compute moments per value of a low-cardinality integer or boolean `group`.

    Looking up a missing group returns empty moments.
    """
    by_group: dict[int, Moments] = defaultdict(lambda: Moments.empty(columns))
    for key, packed in partial_moments(
        df, columns, group.cast("bigint"), weight, stored
    ).collect():
        by_group[key] += Moments.unpack(columns, packed)
    return by_group


def compute_moments(
    df: DataFrame,
    columns: Sequence[str],
    weight: Column | None = None,
    stored: bool = True,
) -> Moments:
    """Compute moments over all rows."""
    return compute_moments_by(df, columns, lit(0), weight, stored)[0]
