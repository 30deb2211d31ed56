"""Ordering operations that never sort a whole table, or a whole hot key, in one task."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    sequence,
    sort_array,
    struct,
)

from tillcast.operators.skew import hot_rows, split_by_hot_keys
from tillcast.sources.storage import materialize, small_table, write_table


def asc_nulls_last(names: Sequence[str]) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(name) for name in names]


def write_sorted_files(
    df: DataFrame, order: Sequence[str], path: str | None = None
) -> DataFrame:
    """Write `df` as sorted, range-partitioned files; return it with `_file` and row `_index`."""
    ordered = df.orderBy(*asc_nulls_last(order))
    stored = write_table(ordered, path) if path else materialize(ordered)
    return stored.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _index"
    )


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    output_col: str = "row_no",
    path: str | None = None,
) -> DataFrame:
    """Number the rows 0, 1, 2, ... in `order`, keeping the sorted files in `path` if it is given.

    A row's number is its index in its file plus the row count of all earlier files. Only one count
    per sort partition is collected and broadcast, and retries cannot change the stored order.
    """
    stored = write_sorted_files(df, order, path)
    row_counts = dict(stored.groupBy("_file").count().collect())
    files = sorted(row_counts, key=lambda file: (len(file), file))
    starts = zip(files, accumulate((row_counts[file] for file in files), initial=0))
    offsets = small_table(df.sparkSession, starts, "_file string, _start bigint")
    row_number = (col("_start") + col("_index")).alias(output_col)
    return stored.join(broadcast(offsets), "_file").select(row_number, *df.columns)


def with_lookback_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lookback: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    skew_proxy: DataFrame | None = None,
) -> DataFrame:
    """Add window columns that read at most `lookback` preceding rows of the same key.

    Regular keys use a single window. Rows of hot keys are numbered and split into chunks, each
    overlapping the previous one by `lookback` rows, so the results match an unchunked window.
    """
    regular_df, hot_df = split_by_hot_keys(df, keys, outline=skew_proxy)
    result = regular_df.withColumns(
        build_columns(Window.partitionBy(*keys).orderBy(*asc_nulls_last(order)))
    )
    if hot_df is None:
        return result

    chunk_size = max(hot_rows(df.sparkSession), lookback)
    primary_chunk = expr(f"_row div {chunk_size}")
    last_overlap_chunk = expr(f"(_row + {lookback}) div {chunk_size}")
    chunked = (
        number_rows(hot_df, [*keys, *order], "_row")
        .withColumn("_chunk", explode(sequence(primary_chunk, last_overlap_chunk)))
        .withColumns(build_columns(Window.partitionBy(*keys, "_chunk").orderBy("_row")))
        .filter(col("_chunk") == primary_chunk)
    )
    return result.unionByName(chunked.drop("_row", "_chunk"))


def top_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "_rank",
) -> DataFrame:
    """Return the top `n` rows per key, ranked from 1.

    Spark also applies the limit before the shuffle, so a hot key shuffles only `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def latest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str, n: int
) -> DataFrame:
    """Collect the last `n` rows per key into a `latest` array, newest first.

    Each element is a struct of the `order` columns and `value_col`.
    """
    projected = df.select(*keys, *order, value_col)
    recent = top_rows(projected, keys, [desc(name) for name in order], n)
    latest = sort_array(collect_list(struct(*order, value_col)), asc=False)
    return recent.groupBy(*keys).agg(latest.alias("latest"))
