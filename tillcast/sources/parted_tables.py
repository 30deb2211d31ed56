"""A versioned table in which each new version rewrites only the affected partitions.

Each version is a small manifest mapping partitions to their data paths. The manifest is written
after the data, so an interrupted write leaves all earlier versions readable.
"""

import json
from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.sources.storage import (
    next_version,
    list_child_numbers,
    published_path,
    small_table,
    write_table,
)

MANIFEST_SCHEMA = "source string, schema string, parts map<int, string>"


class Version(NamedTuple):
    """A table version: its manifest path, source, schema and partition paths."""

    path: str
    source: str
    schema: str
    parts: dict[int, str]


@dataclass(frozen=True)
class PartitionedTable:
    """A versioned table at `path`, partitioned by an integer key such as a calendar period."""

    spark: SparkSession
    path: str

    def version(self, path: str) -> Version:
        return Version(
            path, *self.spark.read.schema(MANIFEST_SCHEMA).parquet(path).first()
        )

    def latest_path(self) -> str | None:
        return published_path(self.spark, f"{self.path}/versions")

    def latest(self) -> Version | None:
        path = self.latest_path()
        return self.version(path) if path else None

    def read(
        self, version: Version, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read a table version, optionally pruned to the given partitions."""
        schema = StructType.fromJson(json.loads(version.schema))
        relative_paths = (
            path
            for n, path in version.parts.items()
            if partitions is None or n in partitions
        )
        if paths := [f"{self.path}/{path}" for path in relative_paths]:
            return self.spark.read.schema(schema).parquet(*paths)
        return small_table(self.spark, [], schema)

    def publish(
        self, df: DataFrame, partition_expr: Column, source: str, base: Version | None
    ) -> Version:
        """Publish a new version on top of `base`, replacing only the partitions present in `df`."""
        name = f"v{next_version(self.spark, f'{self.path}/rows')}"
        data_dir = f"{self.path}/rows/{name}"
        write_table(
            df.withColumn("part", partition_expr),
            data_dir,
            "error",
            partition_by=["part"],
        )
        new_partitions = {
            n: f"rows/{name}/part={n}"
            for n in list_child_numbers(self.spark, data_dir, "part=")
        }
        partitions = (base.parts if base else {}) | new_partitions
        version = Version(
            f"{self.path}/versions/{name}", source, df.schema.json(), partitions
        )
        write_table(
            small_table(self.spark, [version[1:]], MANIFEST_SCHEMA),
            version.path,
            "error",
        )
        return version
