"""Hot key detection and salted joins for skewed data.

Classifying a key as hot affects only how its rows are processed, never the result, so approximate
row counts are sufficient. If a DataFrame is expensive to compute, callers pass an `outline`: a
cheap proxy with roughly the same keys and an optional `_stands_for` row weight.
"""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline_outer,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
)

HOT_ROWS_SETTING = "spark.tillcast.hotKeyRows"
DEFAULT_HOT_ROWS = 10_000

# Only this many of the largest keys are salted, to bound the broadcast size. Any other key holds
# under 1 / MAX_HOT_KEYS of all rows and is processed unsalted, with the same result.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 10_000

# Approximate number of rows sampled from a key that is exactly at the hot key threshold.
SAMPLES_PER_HOT_KEY = 100

BUCKET_COLUMN = "_bundle"

# Spark sizes tasks by shuffle bytes, a poor measure of cost when narrow rows are sorted repeatedly.
TASK_ROWS = 500_000
MIN_TASK_ROWS = 20_000


def hot_rows(spark: SparkSession) -> int:
    """Return the row count threshold above which a key is split across tasks."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def estimate_num_partitions(df: DataFrame) -> int:
    """Return a partition count that caps tasks at about `TASK_ROWS` rows and avoids idle cores."""
    n_rows = df.count()
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(n_rows / TASK_ROWS), min(n_rows // MIN_TASK_ROWS + 1, n_cores), 2
    )


def thinned(outline: DataFrame, above: int | None = None) -> DataFrame:
    """Return a weighted sample large enough to detect keys with more than about `above` rows."""
    step = max((above or hot_rows(outline.sparkSession)) // SAMPLES_PER_HOT_KEY, 1)
    weight = "_stands_for" if "_stands_for" in outline.columns else "1"
    sampled = outline.filter(f"rand(0) * {step} < {weight}")
    return sampled.withColumn("_stands_for", expr(f"greatest({weight}, {step})"))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], above: int | None = None
) -> DataFrame | None:
    """Return the keys whose estimated row count, `_rows`, exceeds `above`, or None if none does.

    Only the key columns are read and only a small sample is counted, which keeps the shuffle small.
    """
    above = above or hot_rows(df.sparkSession)
    hot_keys = (
        thinned(df.select(*keys, *{"_stands_for"} & set(df.columns)), above)
        .groupBy(*keys)
        .agg(F.sum("_stands_for").alias("_rows"))
        .filter(f"_rows > {above}")
        .orderBy(desc("_rows"))
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    return df.sparkSession.createDataFrame(hot_keys) if hot_keys.num_rows else None


def slice_counts(hot: DataFrame, name: str = "_slices") -> DataFrame:
    """Replace each hot key's estimated row count with its number of salts."""
    n_salts = least(ceil(col("_rows") / hot_rows(hot.sparkSession)), lit(MAX_SALTS))
    return hot.withColumn(name, n_salts.cast("int")).drop("_rows")


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool = False,
) -> DataFrame:
    """Join on identically named key columns, using null-safe equality if `match_nulls` is set."""
    if not match_nulls:
        return left.join(right, list(keys), how)
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = (
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    )
    joined = left.join(
        right.withColumnsRenamed(right_keys), reduce(operator.and_, conditions), how
    )
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, right_keys[key]) for key in keys}
        )
    return joined.drop(*right_keys.values())


def split_by_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    above: int | None = None,
    outline: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into cold-key and hot-key rows (None if no key is hot), shuffling neither."""
    hot_keys = find_hot_keys(outline or df, keys, above)
    if hot_keys is None:
        return df, None
    hot_keys = broadcast(hot_keys)
    return (
        join_on(df, hot_keys, keys, "left_anti", match_nulls=True),
        join_on(df, hot_keys, keys, "left_semi", match_nulls=True),
    )


def _with_salt_counts(
    df: DataFrame, hot: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add column `name` with the number of salts for each row's key, or 1 for keys not in `hot`."""
    hot = broadcast(slice_counts(hot, name))
    return join_on(df, hot, keys, "left", match_nulls=True).fillna(1, [name])


def hash_salt(columns: Sequence[str], salt_count_col: str) -> Column:
    """Hash `columns` to a salt. It is deterministic, so a retried task assigns the same one."""
    return pmod(F.hash(*columns), col(salt_count_col))


def explode_salts(salt_count_col: str) -> Column:
    """Replicate a row once per salt value."""
    return explode(sequence(lit(0), col(salt_count_col) - 1))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, without scanning it."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    unique: str | None = None,
    match_nulls: bool = False,
    outline: DataFrame | None = None,
    right_outline: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join that distributes hot keys across tasks.

    The right side is broadcast if it is small enough. Otherwise, a key that is hot on one side is
    salted there, and its rows on the other side are replicated for every salt.
    `unique` names a side, "left" or "right", whose keys are known to be unique, which skips hot key
    detection on that side. `right_outline` must contain only keys present in `right`.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"only inner and left joins can be spread, not {how!r}")
    if fits_broadcast(right):
        return join_on(left, broadcast(right), keys, how, match_nulls)

    if not match_nulls:
        right = right.dropna(subset=list(keys))
    hot_left = None if unique == "left" else find_hot_keys(outline or left, keys)
    hot_right = (
        None if unique == "right" else find_hot_keys(right_outline or right, keys)
    )
    salt_cols = []
    if hot_left is not None:
        left, right = _salt_join_sides(left, right, hot_left, keys, "_left_salt")
        right = right.drop("_copies")
        salt_cols.append("_left_salt")
    if hot_right is None:
        return join_on(left, right, [*keys, *salt_cols], how, match_nulls).drop(
            *salt_cols
        )

    right, left = _salt_join_sides(right, left, hot_right, keys, "_right_salt")
    salt_cols.append("_right_salt")
    right = right.withColumn("_matched", lit(True))
    joined = join_on(left, right, [*keys, *salt_cols], how, match_nulls)
    # A replicated left row always matches under some salt, so drop its unmatched copies.
    filtered = joined.filter(col("_matched") | (col("_copies") == 1))
    return filtered.drop("_matched", "_copies", *salt_cols)


def _salt_join_sides(
    skewed: DataFrame,
    other: DataFrame,
    hot: DataFrame,
    keys: Sequence[str],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    salt = hash_salt(skewed.columns, "_slices")
    return (
        _with_salt_counts(skewed, hot, keys, "_slices")
        .withColumn(salt_col, salt)
        .drop("_slices"),
        _with_salt_counts(other, hot, keys, "_copies").withColumn(
            salt_col, explode_salts("_copies")
        ),
    )


def colocated_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    member: str,
    outline: DataFrame | None,
) -> DataFrame:
    """Left join on group and date keys, keeping each `member` of a group in one partition.

    The output stays partitioned by group and `BUCKET_COLUMN`, so a window over a member needs no
    further shuffle. A hot group's members are hashed into several buckets. Each group's right-side
    rows are collected into a map keyed by date, so the caller must exclude groups with very many of
    them. Null keys never match.
    """
    group, date = keys
    hot = find_hot_keys(outline or left, [group]) or left.selectExpr(
        group, "1L AS _rows"
    ).limit(0)
    left = _with_salt_counts(left, hot, [group], BUCKET_COLUMN).withColumn(
        BUCKET_COLUMN, hash_salt([member], BUCKET_COLUMN)
    )
    values = struct(*(f"`{name}`" for name in right.columns if name not in keys))
    right_by_date = (
        _with_salt_counts(right.dropna(subset=list(keys)), hot, [group], "_copies")
        .withColumn(BUCKET_COLUMN, explode_salts("_copies"))
        .repartition(group, BUCKET_COLUMN)
        .groupBy(group, BUCKET_COLUMN, date)
        .agg(collect_list(values).alias("_partners"))
        .groupBy(group, BUCKET_COLUMN)
        .agg(
            map_from_entries(collect_list(struct(date, "_partners"))).alias("_partners")
        )
    )
    joined = left.join(right_by_date.hint("merge"), [group, BUCKET_COLUMN], "left")
    return joined.select("*", inline_outer(col("_partners")[col(date)])).drop(
        "_partners"
    )
