"""Helpers for paths, output tables and scratch space on any Hadoop-compatible file system."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.errors import MissingInputError, TillcastError
from tillcast.session import default_settings, is_local

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SCRATCH_SCOPE_KEY = "tillcast.scratchScope"
SUCCESS_MARKER = "_SUCCESS"
CODEC_SETTING = "spark.sql.parquet.compression.codec"
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Matches the files and subdirectories that Spark writes to a table directory.
TABLE_FILE_PATTERN = re.compile(r"part-.*\.parquet|_temporary|year=\d+")
_SCRATCH_FOLDER_LOCK = threading.Lock()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, which must not already exist."""
    (fs, src), (_, dst) = _resolve_hadoop_path(spark, source), _resolve_hadoop_path(
        spark, target
    )
    if fs.exists(dst) or not fs.rename(src, dst):
        raise TillcastError(f"could not move {source} to {target}")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has a `_SUCCESS` marker, meaning that the write completed."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def _mark_complete(spark: SparkSession, path: str) -> None:
    fs, marker = _resolve_hadoop_path(spark, f"{path}/{SUCCESS_MARKER}")
    fs.create(marker).close()


def run_once(spark: SparkSession, record: str, stage: Callable[[], object]) -> None:
    """Run `stage` and write a success marker under `record`; skip it if the marker exists."""
    if not is_complete(spark, record):
        stage()
        _mark_complete(spark, record)


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the path, size and mtime of all files under `paths`, without reading their content."""
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return files.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def _list_children(spark: SparkSession, path: str) -> list[str]:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [child.getPath().getName() for child in fs.listStatus(hadoop_path)]


def list_child_numbers(spark: SparkSession, path: str, prefix: str = "") -> list[int]:
    """Return the integers N for which `path/<prefix>N` exists, in ascending order."""
    matches = (
        re.fullmatch(rf"{prefix}(-?\d+)", name) for name in _list_children(spark, path)
    )
    return sorted(int(match[1]) for match in matches if match)


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise unless `path` is missing, is empty, or holds a complete or partially written table."""
    if not is_complete(spark, path) and not all(
        map(TABLE_FILE_PATTERN.fullmatch, _list_children(spark, path))
    ):
        raise TillcastError(
            f"{path} holds files that are not a stored result; not replacing it"
        )


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for checkpoints and intermediate tables, shared by all executors."""
    sc = spark.sparkContext
    with _SCRATCH_FOLDER_LOCK:
        shared_dir = (
            spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if not is_local(spark):
                raise TillcastError(
                    f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
                )
            shared_dir = _new_folder(spark, Path(tempfile.gettempdir()).as_uri())
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def _new_folder(spark: SparkSession, parent: str) -> str:
    path = f"{parent}/tillcast-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def scratch_folder(spark: SparkSession) -> str:
    """Return a new path on shared storage, deleted when its `scratch_scope` or the app exits."""
    scope_dir = spark.sparkContext.getLocalProperty(SCRATCH_SCOPE_KEY)
    return (
        f"{scope_dir}/{uuid.uuid4().hex}"
        if scope_dir
        else _new_folder(spark, shared_folder(spark))
    )


@contextmanager
def scratch_scope(spark: SparkSession, within: str | None = None) -> Iterator[None]:
    """On exit, delete the scratch data written by the block and its concurrent actions.

    Each scope gets its own directory under `within`, which defaults to the shared directory.
    """
    sc = spark.sparkContext
    scope_dir = _new_folder(spark, within or shared_folder(spark))
    outer_scope_dir = sc.getLocalProperty(SCRATCH_SCOPE_KEY)
    sc.setLocalProperty(SCRATCH_SCOPE_KEY, scope_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(SCRATCH_SCOPE_KEY, outer_scope_dir)
        fs, hadoop_path = _resolve_hadoop_path(spark, scope_dir)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files as soon as each action in the block completes.

    They would otherwise stay on the executors' disks until garbage collection triggers cleanup.
    """
    return default_settings(spark, {CLEANUP_SETTING: "true"})


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, falling back to a new scratch directory."""
    return output_dir or scratch_folder(spark)


def _writer(df: DataFrame, marked: bool = True) -> DataFrameWriter:
    """Return a writer that uses Zstandard compression unless the user has configured a codec."""
    writer = df.write.option(
        "compression", df.sparkSession.conf.get(CODEC_SETTING, None) or "zstd"
    )
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", marked)


def write_table(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as Parquet, overwriting any existing table by default, and read it back."""
    spark = df.sparkSession
    require_replaceable(spark, path)
    _writer(df).parquet(path, mode=mode, partitionBy=list(partition_by) or None)
    stored = spark.read.schema(df.schema).parquet(path)
    if not partition_by:
        return stored
    if not any("=" in name for name in _list_children(spark, path)):
        # An empty DataFrame produces no partitions, so write an empty file to preserve the schema.
        return write_table(df.limit(0), path, "append")
    return stored.select(df.columns)


def assemble_table(df: DataFrame, staged: Iterable[str], path: str) -> DataFrame:
    """Write `df` like `write_table`, then move in the data files from the `staged` directories.

    Staged files must have the same schema as `df` and be on the same file system as `path`. The
    success marker is written only after all files have been moved.
    """
    spark = df.sparkSession
    require_replaceable(spark, path)
    _writer(df, marked=False).parquet(path, mode="overwrite")
    for i, staging_dir in enumerate(staged):
        for name in filter(
            TABLE_FILE_PATTERN.fullmatch, _list_children(spark, staging_dir)
        ):
            move(
                spark,
                f"{staging_dir}/{name}",
                f"{path}/part-{i}{name.removeprefix('part')}",
            )
    _mark_complete(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def read_or_build_table(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at `path`, building and writing it first unless it is already complete."""
    return (
        spark.read.parquet(path)
        if is_complete(spark, path)
        else write_table(build(), path)
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch space. The copy supports column pruning and survives executor loss."""
    return write_table(df, f"{scratch_folder(df.sparkSession)}/rows", mode="error")


def apply_checkpointed_steps(
    df: DataFrame, step_fn: Callable[[DataFrame, int], DataFrame], n_steps: int
) -> DataFrame:
    """Apply `step_fn` `n_steps` times, materializing each result and deleting the previous one."""
    spark = df.sparkSession
    scratch_dir = scratch_folder(spark)
    current = write_table(df, f"{scratch_dir}/0", mode="error")
    for step in range(n_steps):
        current = write_table(
            step_fn(current, step), f"{scratch_dir}/{step + 1}", mode="error"
        )
        fs, previous_path = _resolve_hadoop_path(spark, f"{scratch_dir}/{step}")
        fs.delete(previous_path, True)
    return current


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory, preserving its partitions and their row order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of the block; lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def next_version(spark: SparkSession, path: str) -> int:
    """Return the next unused version number under `path`, counting incomplete writes as used."""
    return max(list_child_numbers(spark, path, "v"), default=0) + 1


def publish(df: DataFrame, path: str) -> DataFrame:
    """Atomically publish `df` as the next version of a table.

    Earlier versions are untouched, so `read_published` keeps working during and after a failure.
    """
    return write_table(
        df, f"{path}/v{next_version(df.sparkSession, path)}", mode="error"
    )


def published_path(spark: SparkSession, path: str) -> str | None:
    """Return the path of a table's latest committed version, or None if there is none."""
    folders = (
        f"{path}/v{version}"
        for version in reversed(list_child_numbers(spark, path, "v"))
    )
    return next((folder for folder in folders if is_complete(spark, folder)), None)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed version of a table."""
    version_path = published_path(spark, path)
    if version_path is None:
        raise MissingInputError(f"nothing has been published in {path}")
    return spark.read.parquet(version_path)


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
