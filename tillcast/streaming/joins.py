"""Streaming jobs that join sales to their covariates."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillcast.columns import (
    CALENDAR_FEATURES,
    PASSTHROUGH_COLUMNS,
    COVARIATES,
    PANEL_ROW,
    SALES_COLUMNS,
    STORE_WEEK_KEY,
)
from tillcast.functions.cleaning import all_not_null
from tillcast.operators.features import with_calendar_features
from tillcast.operators.panel import (
    column_medians,
    ensure_columns,
    impute,
    join_covariates,
    join_inputs,
    medians_table,
    build_skew_proxies,
    read_medians,
    find_hot_readings,
)
from tillcast.operators.weekly import filter_by_dates
from tillcast.sources.batch_tables import AppendTable, KeyedTable
from tillcast.sources.layouts import READINGS, SALES
from tillcast.sources.storage import output_folder, read_or_build_table
from tillcast.sources.tables import Inputs, read_inputs
from tillcast.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_table_stream,
    run_batches,
)

log = logging.getLogger(__name__)

JOIN_INTERVAL = "INTERVAL 28 DAYS"


def stream_enriched_sales(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Join incoming sales to static covariates and stores, impute nulls and add calendar features.

    Medians are computed and persisted before the first run, so imputation is consistent across
    restarts. Each batch reads only the covariates for its own dates.
    """
    base_dir = output_folder(spark, output_dir)
    inputs = read_inputs(spark, input_dir)

    def compute_medians() -> DataFrame:
        return medians_table(spark, column_medians(inputs.sales, inputs.covariates))

    medians = read_medians(
        read_or_build_table(spark, f"{base_dir}/fill_values", compute_medians)
    )
    table = AppendTable(spark, f"{base_dir}/enriched_sales")
    columns = [
        *PANEL_ROW,
        *CALENDAR_FEATURES,
        "is_holiday",
        *COVARIATES,
        *PASSTHROUGH_COLUMNS,
    ]
    hot_readings = find_hot_readings(inputs.covariates)

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings = filter_by_dates(inputs.covariates, batch_df.select("week_date"))
        skew_proxies = build_skew_proxies(batch_df, readings, hot_readings)
        panel = ensure_columns(
            join_inputs(Inputs(batch_df, readings, inputs.stores), skew_proxies),
            PASSTHROUGH_COLUMNS,
        )
        table.append(
            with_calendar_features(impute(panel, medians)).select(columns), batch_id
        )

    stream = read_table_stream(spark, input_dir, SALES, pace)
    run_batches(stream, enrich_batch, f"{table.path}_checkpoint", pace)
    return table.read()


def _watermark(df: DataFrame, disorder: str) -> Column:
    """Return the slower stream's latest arrival time minus `disorder`; null until both have data."""
    latest_arrivals = df.groupBy("is_sale").agg(F.max("received_at").alias("newest"))
    return latest_arrivals.selectExpr(
        f"if(count(*) = 2, min(newest) - INTERVAL {disorder}, NULL)"
    ).scalar()


def _drop_expired_rows(df: DataFrame, disorder: str) -> DataFrame:
    """Drop rows whose join window ended before the watermark."""
    is_expired = col("received_at") + expr(JOIN_INTERVAL) < _watermark(df, disorder)
    return df.filter(~is_expired.eqNullSafe(True)).drop("batch")


def join_state_table(
    spark: SparkSession, output_dir: str, disorder: str = "1 day"
) -> KeyedTable:
    """Return the state table that buffers both streams. Its snapshots evict expired rows."""
    return KeyedTable(
        spark, f"{output_dir}/waiting", lambda df: _drop_expired_rows(df, disorder)
    )


def _join_sales_to_readings(
    sales_source: DataFrame, readings_source: DataFrame
) -> DataFrame:
    sales = sales_source.filter("is_sale").selectExpr(
        *SALES_COLUMNS, "is_holiday", "received_at AS sold"
    )
    readings = readings_source.filter("NOT is_sale").selectExpr(
        "reading_id", *STORE_WEEK_KEY, *COVARIATES, "is_holiday", "received_at AS read"
    )
    matched = join_covariates(sales, readings).filter(
        f"abs(read - sold) <= {JOIN_INTERVAL}"
    )
    return matched.select(*PANEL_ROW, "is_holiday", *COVARIATES)


def stream_covariate_match(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    disorder: str = "1 day",
) -> DataFrame:
    """Join streaming sales and readings on store and date if they arrive at most 28 days apart.

    Join state is kept in a table so that each batch can split its own hot keys. A row expires once
    both streams have passed the end of its join window by more than `disorder`, the watermark
    delay. Rows behind the watermark are counted in a warning and still get all their matches, but
    their batch has to scan all previous batches.
    """
    base_dir = output_folder(spark, output_dir)
    table = AppendTable(spark, f"{base_dir}/matched_sales")
    state_table = join_state_table(spark, base_dir, disorder)

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_table.upsert(batch_df, batch_id)
        new_rows = state_table.changes.read_batches([batch_id]).drop("batch")
        if state_table.last_batch(before=batch_id) is None:
            return table.append(_join_sales_to_readings(new_rows, new_rows), batch_id)
        history = state_table.read(before=batch_id)
        if late_count := new_rows.filter(
            col("received_at") < _watermark(history, disorder)
        ).count():
            log.warning(
                "%d rows are out of order by more than %s", late_count, disorder
            )
            history = state_table.changes.read(before=batch_id)
        history = filter_by_dates(history, new_rows.select("week_date"))
        table.append(
            _join_sales_to_readings(new_rows, new_rows.unionByName(history)).union(
                _join_sales_to_readings(history, new_rows)
            ),
            batch_id,
        )

    sales, readings = (
        read_table_stream(spark, input_dir, layout, pace, needs=["received_at"])
        .select(*(field.name for field in layout.table_fields))
        .withColumn("is_sale", lit(layout is SALES))
        for layout in (SALES, READINGS)
    )
    stream = sales.unionByName(readings, allowMissingColumns=True)
    stream = stream.filter(all_not_null([*STORE_WEEK_KEY, "received_at"]))
    run_batches(stream, join_batch, f"{state_table.path}_checkpoint", pace)
    return table.read()
