"""Read input tables from `<input_dir>/<table>.parquet`, a Parquet file or a directory of them.

A merge target directory is also a valid input, in which case the latest table versions are read.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tillcast.columns import SERIES_KEY
from tillcast.errors import MissingInputError
from tillcast.functions.cleaning import as_flag, nan_to_null
from tillcast.session import run_concurrently
from tillcast.sources.layouts import LAYOUTS, SALES, Field, Layout
from tillcast.sources.parted_tables import PartitionedTable
from tillcast.sources.storage import exists

# Per-row metadata added by a merge; not part of the sales, readings or stores data.
MERGE_METADATA_COLUMNS = {"file_id", "outcome"}


class Inputs(NamedTuple):
    """The three input tables for a forecast."""

    sales: DataFrame
    covariates: DataFrame
    stores: DataFrame


def table_path(input_dir: str, table: str) -> str:
    """Return the Parquet path of an input table."""
    return f"{input_dir}/{table}.parquet"


def merged_table(
    spark: SparkSession, base_dir: str, layout: Layout
) -> PartitionedTable:
    """Return the merge target table for `layout` under `base_dir`."""
    return PartitionedTable(spark, f"{base_dir}/merged/{layout.table}")


def table_location(spark: SparkSession, input_dir: str, layout: Layout) -> str:
    """Return the input's `table_path` or, if only a merged table exists, its latest manifest."""
    path = table_path(input_dir, layout.table)
    if exists(spark, path):
        return path
    return merged_table(spark, input_dir, layout).latest_path() or path


def require_paths(spark: SparkSession, paths: Sequence[str]) -> None:
    """Raise `MissingInputError` listing all missing paths, if any."""
    missing = [path for path in paths if not exists(spark, path)]
    if missing:
        raise MissingInputError(f"missing input: {', '.join(missing)}")


def require_columns(df: DataFrame, columns: Sequence[str], table_name: str) -> None:
    """Raise `MissingInputError` listing all `columns` missing from `df`, if any."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingInputError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )


def normalize_columns(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Rename columns from their CSV headers to their canonical field names.

    If several columns match one field, the preferred alias takes the field name and the others
    get a numeric suffix, since Spark resolves column names case-insensitively.
    """
    renames = {}
    for field in fields:
        aliases = dict.fromkeys((*field.headers, field.name))
        for rank, alias in enumerate(name for name in aliases if name in df.columns):
            renames[alias] = f"{field.name}_{rank}" if rank else field.name
    return df.toDF(*(renames.get(name, name) for name in df.columns))


def _cast_field(field: Field, source_type: str) -> Column:
    column = col(field.name)
    if field.dtype == "flag":
        return as_flag(column, source_type)
    if field.name in SERIES_KEY and source_type == "string":
        return column
    column = column.cast(field.dtype)
    return nan_to_null(column) if field.dtype == "double" else column


def conform(df: DataFrame, layout: Layout) -> DataFrame:
    """Validate a table against its layout, then rename and cast its known columns.

    NaN becomes null and flags become integers. String store and department IDs remain strings.
    If the row ID column is missing, it is generated by hashing. Unknown columns pass through.
    """
    fields = layout.table_fields
    if MERGE_METADATA_COLUMNS <= set(df.columns):
        df = df.drop(
            *{*MERGE_METADATA_COLUMNS, "received_at"} - {field.name for field in fields}
        )
    df = normalize_columns(df, fields)
    require_columns(
        df, [field.name for field in fields if field.required], layout.table
    )
    dtypes = dict(df.dtypes)
    columns = {
        f.name: _cast_field(f, dtypes[f.name]) for f in fields if f.name in dtypes
    }
    if layout.row_id and layout.row_id not in dtypes:
        columns[layout.row_id] = xxhash64(*columns.values())
    return df.withColumns(columns)


def read_tables(
    spark: SparkSession, input_dir: str, *layouts: Layout
) -> list[DataFrame]:
    """Read the given input tables after checking that they all exist."""
    paths = {layout: table_location(spark, input_dir, layout) for layout in layouts}
    require_paths(spark, list(paths.values()))

    def read_table(layout: Layout) -> DataFrame:
        if paths[layout] == table_path(input_dir, layout.table):
            return conform(spark.read.parquet(paths[layout]), layout)
        merged = merged_table(spark, input_dir, layout)
        return conform(merged.read(merged.version(paths[layout])), layout)

    return run_concurrently(spark, (partial(read_table, layout) for layout in layouts))


def read_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read only the sales table."""
    return read_tables(spark, input_dir, SALES)[0]


def read_inputs(spark: SparkSession, input_dir: str) -> Inputs:
    """Read sales, covariates and stores."""
    return Inputs(*read_tables(spark, input_dir, *LAYOUTS))
