"""Parquet tables written in numbered batches, for streaming and incremental jobs.

Each batch is a `batch=<number>` partition that becomes visible once committed. Writes are
idempotent and readers ignore partial writes, so a job can safely replay batches after a restart.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from tillcast.errors import MissingInputError
from tillcast.sources.storage import is_complete, list_child_numbers, write_table

Combine = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class AppendTable:
    """An append-only table, read as the union of its committed batches."""

    spark: SparkSession
    path: str

    def has(self, batch_id: int) -> bool:
        return is_complete(self.spark, f"{self.path}/batch={batch_id}")

    def append(self, df: DataFrame, batch_id: int) -> None:
        if not self.has(batch_id):
            write_table(df, f"{self.path}/batch={batch_id}")

    def append_unseen(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append a new batch with the rows whose `key_cols` values are not in the table yet."""
        last_batch_id = self.last_batch()
        if last_batch_id is not None:
            existing_keys = (
                self.read().select(struct(*key_cols).alias("_seen")).distinct()
            )
            df = df.join(existing_keys, struct(*key_cols) == col("_seen"), "left_anti")
        if last_batch_id is None or not df.isEmpty():
            self.append(df, 0 if last_batch_id is None else last_batch_id + 1)

    def _started(self, after: int | None, before: int | None) -> list[int]:
        return [
            batch_id
            for batch_id in list_child_numbers(self.spark, self.path, "batch=")
            if (after is None or batch_id > after)
            and (before is None or batch_id < before)
        ]

    def batches(self, after: int | None = None, before: int | None = None) -> list[int]:
        """Return the committed batch IDs between `after` and `before`, both exclusive."""
        return list(filter(self.has, self._started(after, before)))

    def last_batch(self, before: int | None = None) -> int | None:
        return next(filter(self.has, reversed(self._started(None, before))), None)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the `batch` partition column."""
        if not batch_ids:
            raise MissingInputError(f"nothing has been written to {self.path}")
        paths = (f"{self.path}/batch={batch_id}" for batch_id in batch_ids)
        df = self.spark.read.option("basePath", self.path).parquet(*paths)
        return df.withColumn("batch", col("batch").cast("bigint"))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch `before`."""
        return self.read_batches(self.batches(before=before)).drop("batch")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, updated by batches of upserts.

    A batch stores only its own rows, so its cost does not grow with the table. `combine` merges
    each key's rows from multiple batches into one. It runs on read, over the latest snapshot and
    all later batches; a new snapshot is written every `snapshot_every` batches.
    """

    spark: SparkSession
    path: str
    combine: Combine
    snapshot_every: int = 16

    @property
    def changes(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.path}/changes")

    @property
    def snapshots(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.path}/snapshots")

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert `df`, which must contain at most one row per key."""
        self.changes.append(df, batch_id)
        if (
            len(self.changes.batches(after=self.snapshots.last_batch()))
            >= self.snapshot_every
        ):
            self.snapshots.append(self.read(before=batch_id + 1), batch_id)

    def last_batch(self, before: int | None = None) -> int | None:
        latest_ids = (
            self.changes.last_batch(before),
            self.snapshots.last_batch(before),
        )
        return max(
            (batch_id for batch_id in latest_ids if batch_id is not None), default=None
        )

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to batch `before`.

        If `keys` is given, rows are filtered to those keys before merging.
        """
        snapshot_id = self.snapshots.last_batch(before)
        pending_ids = self.changes.batches(snapshot_id, before)
        if snapshot_id is None:
            df = self.changes.read_batches(pending_ids)
            n_batches = len(pending_ids)
        else:
            df = self.snapshots.read_batches([snapshot_id])
            n_batches = 1 + len(pending_ids)
            if pending_ids:
                df = df.unionByName(self.changes.read_batches(pending_ids))
        if keys is not None:
            df = df.join(keys, keys.columns, "left_semi")
        return df.drop("batch") if n_batches == 1 else self.combine(df)


def keep_latest_by_key(*keys: str) -> Combine:
    """Return a function that deduplicates by `keys`, keeping the row from the latest batch."""

    def deduplicate(df: DataFrame) -> DataFrame:
        row = struct(*df.drop("batch").columns)
        return df.groupBy(*keys).agg(max_by(row, "batch").alias("row")).select("row.*")

    return deduplicate
