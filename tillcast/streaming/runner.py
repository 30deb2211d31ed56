"""Helpers for reading Parquet directories as streams and running streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.operators.panel import ensure_columns
from tillcast.session import default_settings, is_local
from tillcast.sources.layouts import Layout
from tillcast.sources.storage import list_child_numbers, scratch_scope, small_table
from tillcast.sources.tables import conform, require_columns, require_paths, table_path

BatchHandler = Callable[[DataFrame, int], None]

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    Without an `interval`, the query processes the available files and stops. With one, such as
    "1 minute", it keeps polling for new files. `files_per_batch` splits a backlog into
    micro-batches, oldest files first.
    """

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    spark: SparkSession, path: str, schema: str | StructType, trigger: TriggerConfig
) -> DataFrame:
    """Read a Parquet file or a directory of Parquet files as a stream."""
    require_paths(spark, [path])
    # By default, Spark ignores files more than a week older than the newest file.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if trigger.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    # The file source accepts only directories and globs, so use a glob to support single files.
    parent, _, name = path.rpartition("/")
    return reader.parquet(f"{parent}/{{{name}}}")


def stored_schema(
    spark: SparkSession, path: str, default_schema: str | StructType
) -> str | StructType:
    """Infer the schema of the files in `path`, or return `default_schema` if there are none yet."""
    require_paths(spark, [path])
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as exc:
        if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return default_schema


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    layout: Layout,
    trigger: TriggerConfig,
    needs: Sequence[str] = (),
) -> DataFrame:
    """Stream an input table with the same validation and cleaning as the batch reader.

    Missing optional columns are added as nulls, except those in `needs`, which are required.
    """
    path = table_path(input_dir, layout.table)
    fields = layout.table_fields
    default_schema = ", ".join(
        f"{f.name} {f.dtype.replace('flag', 'boolean')}" for f in fields
    )
    stream = conform(
        read_stream(spark, path, stored_schema(spark, path, default_schema), trigger),
        layout,
    )
    require_columns(stream, needs, layout.table)
    return ensure_columns(
        stream, {f.name: f.dtype.replace("flag", "int") for f in fields}
    )


def _state_defaults(spark: SparkSession) -> dict[str, str]:
    """Return state store defaults: RocksDB, so state can exceed memory, and one partition per core.

    A query's partition count is fixed on its first run. A cluster may scale up later, so it gets
    at least the session's shuffle partition count.
    """
    conf_key = "spark.sql.shuffle.partitions"
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = (
        num_cores if is_local(spark) else max(num_cores, int(spark.conf.get(conf_key)))
    )
    return ROCKSDB_STATE_SETTINGS | {conf_key: str(num_partitions)}


def make_stateful_handler(
    write_batch: BatchHandler, is_committed: Callable[[int], bool]
) -> BatchHandler:
    """Wrap `write_batch` for use in a stateful query, such as an aggregation or join.

    State is updated only when a batch is evaluated, so a replayed batch must be evaluated even if
    its output is already committed.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_committed(batch_id):
            batch_df.write.save(format="noop", mode="overwrite")
        write_batch(batch_df, batch_id)

    return handle_batch


def run_batches(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    trigger: TriggerConfig,
    mode: str = "append",
) -> None:
    """Start or resume a query, passing each batch and its ID to `handler`, and await termination.

    The last batch may be replayed after a restart. If the query has not seen any files, `handler`
    gets one empty batch to create its tables. Scratch space is cleaned up after each batch.
    """
    spark = stream.sparkSession

    def handle_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            handler(batch_df, batch_id)

    writer = stream.writeStream.outputMode(mode).foreachBatch(handle_with_cleanup)
    trigger_kwargs = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    with default_settings(spark, _state_defaults(spark)):
        query = writer.trigger(**trigger_kwargs).start(
            checkpointLocation=checkpoint_dir
        )
    query.awaitTermination()
    if not list_child_numbers(spark, f"{checkpoint_dir}/offsets"):
        handle_with_cleanup(small_table(spark, [], stream.schema), -1)
