"""Build the feature table and its train/test split from the three input tables."""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from tillcast.columns import (
    PASSTHROUGH_COLUMNS,
    COVARIATES,
    FEATURES,
    PANEL_ROW,
    PERIOD_KEY,
    ROW_IDS,
    SALES_KEY,
    SALES_COLUMNS,
    STORE_WEEK_KEY,
)
from tillcast.functions.calendar import utc_ntz_to_timestamp
from tillcast.operators.features import (
    build_complete_rows,
    compute_history_changes,
    with_calendar_features,
    with_history_features,
)
from tillcast.operators.ordering import number_rows
from tillcast.operators.panel import (
    Median,
    column_medians,
    ensure_columns,
    impute,
    join_covariates,
    join_inputs,
    medians_table,
    build_skew_proxies,
)
from tillcast.operators.split import Split, split_by_time
from tillcast.session import run_concurrently
from tillcast.sources.batch_tables import KeyedTable, keep_latest_by_key
from tillcast.sources.layouts import READINGS, SALES
from tillcast.sources.storage import (
    assemble_table,
    shuffle_cleanup,
    materialize,
    list_child_numbers,
    output_folder,
    scratch_folder,
    scratch_scope,
    write_table,
)
from tillcast.sources.tables import (
    Inputs,
    read_inputs,
    read_sales,
    read_tables,
    require_columns,
    table_location,
)

log = logging.getLogger(__name__)

PANEL_COLUMNS = (*PANEL_ROW, "is_holiday", *COVARIATES, *PASSTHROUGH_COLUMNS)
MICROSECONDS_PER_DAY = 86_400_000_000


def feature_rows(
    inputs: Inputs, stored: bool = False
) -> tuple[DataFrame, list[Median]]:
    """Return the feature table, intended for a single pass, and its imputation medians.

    If `stored` is true, the rows are materialized to scratch space while the medians are computed,
    and imputation is applied on read.
    """
    skew_proxies = build_skew_proxies(inputs.sales, inputs.covariates)

    def compute_features() -> DataFrame:
        df = build_complete_rows(inputs, skew_proxies)
        return materialize(df) if stored else df

    compute_medians = partial(
        column_medians, inputs.sales, inputs.covariates, skew_proxies
    )
    df, medians = run_concurrently(
        inputs.sales.sparkSession, [compute_features, compute_medians]
    )
    return impute(df, medians), medians


def build_features(
    inputs: Inputs, folder: str | None = None
) -> tuple[DataFrame, list[Median]]:
    """Materialize the feature table and return it with its imputation medians.

    If `folder` is given, the table is written there as `feature_table`, partitioned by year and
    quarter. Otherwise it is written to scratch space.
    """
    with shuffle_cleanup(inputs.sales.sparkSession):
        features, medians = feature_rows(inputs, stored=not folder)
        if folder:
            features = write_table(
                features, f"{folder}/feature_table", partition_by=PERIOD_KEY
            )
    return features, medians


def build_split(inputs: Inputs, folder: str | None = None) -> Split:
    """Build the feature table, split it chronologically and log the row counts."""
    return _split_and_report(*build_features(inputs, folder))


def _split_and_report(features: DataFrame, medians: list[Median]) -> Split:
    split = replace(split_by_time(features), medians=medians)
    panel_row_count = medians[0].n_values + medians[0].n_missing
    log.info(
        "dropped %d of %d rows as incomplete; %d features, %d train rows, %d test rows",
        panel_row_count - split.timeline.rows,
        panel_row_count,
        len(FEATURES),
        split.train_rows,
        split.test_rows,
    )
    return split


def read_split(spark: SparkSession, input_dir: str) -> Split:
    """Build the train/test split from `input_dir`, materializing the features to scratch space."""
    return build_split(read_inputs(spark, input_dir))


def joined_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Left join sales to covariates and store attributes, keeping a single holiday flag.

    Multiple readings for the same store and date fan out the matching sales rows. Rows with no
    matching reading or store are kept with nulls.
    """
    panel = join_inputs(read_inputs(spark, input_dir))
    return ensure_columns(panel, PASSTHROUGH_COLUMNS).select(*PANEL_COLUMNS)


def covariate_medians(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact median of each covariate over the panel, for use in imputation.

    Each reading is weighted by the number of sales rows it joins to.
    """
    return medians_table(
        spark, column_medians(*read_tables(spark, input_dir, SALES, READINGS))
    )


def impute_covariates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute missing covariates with their medians and count the imputed values per row."""
    sales, covariates = read_tables(spark, input_dir, SALES, READINGS)
    n_filled = sum(col(name).isNull().cast("int") for name in COVARIATES)
    panel = join_covariates(sales, covariates).select(
        *ROW_IDS, *STORE_WEEK_KEY, *COVARIATES, n_filled.alias("n_filled")
    )
    return impute(panel, column_medians(sales, covariates))


def calendar_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive the seven calendar features for each sales row."""
    return with_calendar_features(
        read_sales(spark, input_dir).select("sale_id", "week_date")
    )


def lag_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add sales lags of 1, 2, 3, 4, 12 and 52 rows within each series.

    Each series is ordered by date, then `sale_id`. Lags are row-based: missing weeks are not
    filled in, and duplicate dates count as separate rows.
    """
    return with_history_features(
        read_sales(spark, input_dir).select(*SALES_COLUMNS), windows=()
    )


def rolling_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the rolling mean and standard deviation of sales over 3, 7 and 13 rows per series.

    Windows exclude the current row and yield null unless they are full and contain no null sales.
    """
    return with_history_features(
        read_sales(spark, input_dir).select(*SALES_COLUMNS), lags=()
    )


def sort_panel(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the panel sorted by store, department and date, with global row numbers.

    Reading the `sorted_panel` files in name order yields rows in `row_no` order. Nulls sort last.
    """
    path = f"{output_folder(spark, output_dir)}/sorted_panel"
    numbered = number_rows(
        joined_panel(spark, input_dir), [*SALES_KEY, *ROW_IDS], path=path
    )
    return numbered.select("row_no", *PANEL_ROW)


def feature_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the feature table for model training: complete panel rows with their 24 features.

    Features are computed before incomplete rows are dropped, so those rows still contribute to lags
    and rolling windows. The first 52 rows of a series are always dropped, as they have no `lag_52`.
    """
    return build_split(
        read_inputs(spark, input_dir), output_folder(spark, output_dir)
    ).table


def time_split(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the earliest 80% of the feature rows to `train` and the rest to `test`.

    The cutoff is computed over rows, not distinct dates, and no date spans both sets. The result
    contains every row with its `subset`. Rows are staged once, partitioned by quarter, and whole
    partitions are moved to their subset; only the partition containing the cutoff is rewritten.
    """
    inputs = read_inputs(spark, input_dir)
    folder = output_folder(spark, output_dir)
    with scratch_scope(spark, within=folder):
        features, medians = feature_rows(inputs)
        staging_dir = scratch_folder(spark)
        df = features.selectExpr("*", "4 * year + quarter AS part")
        split = _split_and_report(
            write_table(df, staging_dir, partition_by=["part"]), medians
        )
        cutoff_partition = (
            4 * split.cutoff.year + (split.cutoff.month + 2) // 3 if split.cutoff else 0
        )
        partitions = list_child_numbers(spark, staging_dir, "part=")

        def write_subset(name: str, full_partitions: list[int]) -> DataFrame:
            boundary_rows = split.table.filter(
                (col("part") == cutoff_partition) & (split.subset == name)
            )
            staged_paths = (
                f"{staging_dir}/part={partition}" for partition in full_partitions
            )
            return assemble_table(
                boundary_rows.drop("part"), staged_paths, f"{folder}/{name}"
            )

        subsets = {
            "train": [n for n in partitions if n < cutoff_partition],
            "test": [n for n in partitions if n > cutoff_partition],
        }
        train, test = run_concurrently(
            spark, (partial(write_subset, name, subsets[name]) for name in subsets)
        )
    return train.unionByName(test).select(
        *PANEL_ROW,
        split.cutoff_date.alias("cutoff_date"),
        split.subset.alias("subset"),
        *FEATURES,
    )


def history_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the lag and rolling feature table maintained by `incremental_feature_refresh`."""
    return KeyedTable(
        spark, f"{output_dir}/history_features", keep_latest_by_key("sale_id")
    )


def incremental_feature_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    recent_days: int = 28,
) -> DataFrame:
    """Incrementally update the stored lag and rolling features and return the upserted rows.

    Each run ingests every row whose `sale_id` is not stored yet, regardless of its `received_at`.
    With no new rows, the run is a no-op and returns the previous run's changes. The first run
    bootstraps the table from rows received at least `recent_days` before the latest one.
    """
    table = history_table(spark, output_folder(spark, output_dir))
    sales = read_sales(spark, input_dir)
    # New rows are detected by their source ID, so a content hash is not a valid substitute.
    raw_sales = spark.read.parquet(table_location(spark, input_dir, SALES))
    require_columns(raw_sales, ["sale_id", "received_at"], SALES.table)

    if table.last_batch() is None:
        received_micros = unix_micros(utc_ntz_to_timestamp("received_at"))
        latest_micros = sales.agg(F.max(received_micros)).first()[0] or 0
        initial_sales = sales.filter(
            received_micros <= latest_micros - recent_days * MICROSECONDS_PER_DAY
        )
        initial_features = with_history_features(initial_sales.select(*SALES_COLUMNS))
        table.upsert(initial_features.withColumn("outcome", lit("inserted")), 0)
    stored = table.read()
    new_sales = materialize(
        sales.select(*SALES_COLUMNS).join(stored, "sale_id", "left_anti")
    )
    if not new_sales.isEmpty():
        table.upsert(
            compute_history_changes(stored, new_sales, outline=sales),
            table.last_batch() + 1,
        )
    return table.changes.read_batches([table.last_batch()]).drop("batch")
