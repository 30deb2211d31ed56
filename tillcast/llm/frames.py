"""Moving corpus rows between Spark, Arrow and shared storage with bounded memory and disk."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.operators.skew import estimated_bytes
from tillcast.session import default_settings
from tillcast.sources.storage import (
    materialize,
    scratch_folder,
    scratch_scope,
    write_table,
)

Columns = Sequence[pa.Array | np.ndarray | Sequence]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20
REPARTITION_BYTES = 16 << 20
STORE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Once a table is written, nothing needs the shuffle files that led to it.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
TEXT_KEY = ["id_hash", "text_hash"]


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """One table of a corpus folder. A modest one in few files is dealt to all cores."""
    table = spark.read.parquet(f"{input_dir}/{name}.parquet")
    cores = spark.sparkContext.defaultParallelism
    worth_dealing = BATCH_BYTES < estimated_bytes(table) < cores * REPARTITION_BYTES
    return (
        table.repartition(cores)
        if worth_dealing and len(table.inputFiles()) < cores
        else table
    )


def store(df: DataFrame) -> DataFrame:
    """Compute `df` once into the shared folder, where it outlives any executor."""
    with default_settings(df.sparkSession, STORE_SETTINGS):
        return materialize(df)


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[..., DataFrame], *arguments
) -> DataFrame:
    """Store the result of `build`, and free the tables that it stored along the way."""
    path = f"{scratch_folder(spark)}/rows"
    with default_settings(spark, STORE_SETTINGS), scratch_scope(spark):
        return write_table(build(*arguments), path, mode="error")


def text_or_empty(text_col: str) -> Column:
    """A text column in which null reads as the empty text."""
    return coalesce(col(text_col), lit(""))


def text_key(id_col: str, text_col: str) -> list[Column]:
    """Columns by which findings about a text return to its row, even if ids are null or repeat.

    The id is part of the key so that copies of one text do not meet in one task.
    """
    return [
        F.hash(id_col).cast("long").alias("id_hash"),
        xxhash64(text_col).alias("text_hash"),
    ]


def join_on_text_key(
    texts: DataFrame, findings: DataFrame, how: str = "left"
) -> DataFrame:
    """Join a row of findings to each text. Hashing the findings saves sorting the texts."""
    return texts.join(findings.hint("shuffle_hash"), TEXT_KEY, how)


def sample_by_hash(df: DataFrame, rows: int, of: int, *by: str | Column) -> DataFrame:
    """About `rows` of the `of` rows of `df`, picked by a hash and hence alike on any cluster."""
    return df.where(pmod(xxhash64(*by, lit("sample")), lit(max(of, 1))) < rows)


def repartition_for_compute(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Shuffle small rows that stand for much work, which Spark would join into too few tasks."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def pack_row() -> Column:
    """All input columns as one, `row`, out of the way of an operator's working columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, **outputs: Column) -> DataFrame:
    """The columns inside `row` and the `outputs`, which replace input columns of their names."""
    names = df.schema["row"].dataType.names
    inputs = {name.lower(): col("row")[name].alias(name) for name in names}
    added = {name.lower(): column.alias(name) for name, column in outputs.items()}
    return df.select(*(inputs | added).values())


def column_type_ddl(df: DataFrame, column: str) -> str:
    """A column's type as it is written in a schema."""
    return df.select(column).schema[0].dataType.simpleString()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Hand texts to Python a few megabytes at a time, unless the user has chosen a size."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.cast(kind) if isinstance(column, pa.Array) else pa.array(column, kind)
        for column, kind in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_stream(
    df: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Pass each partition's batches through `work`, which yields the columns of `schema`."""
    limit_arrow_batch_size(df.sparkSession)
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        for columns in work(batch for batch in batches if batch.num_rows):
            if columns and len(columns[0]):
                yield _to_record_batch(columns, layout)
        # An idle worker would otherwise hold on to the most that it ever used.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    run.__name__ = work.__name__
    return df.mapInArrow(run, schema)


def map_batches(df: DataFrame, work: Callable[..., Columns], schema: str) -> DataFrame:
    """Call `work` with the columns of each batch; it returns the columns of `schema`."""

    def run(batches):
        return (work(*batch.columns) for batch in batches)

    run.__name__ = work.__name__
    return map_stream(df, run, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], work: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Call `work` with each group, whose size the caller must have bounded."""
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def run(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(work(group), layout)])

    run.__name__ = work.__name__
    return df.groupBy(*keys).applyInArrow(run, schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of some batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def batch_rows(rows: Iterable[tuple]) -> Iterator[Columns]:
    """Rows as the columns of batches of about `BATCH_BYTES`."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(map(sys.getsizeof, row))
        if size >= BATCH_BYTES:
            yield list(zip(*held))
            held, size = [], 0
    yield list(zip(*held))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array end to end, and the offsets at which values start."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """A matrix as an array column, a list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """An array column as a matrix at least `width` wide, in which short lists end in zeros."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
