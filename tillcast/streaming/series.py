"""Streaming jobs that compute features and spike alerts from each series' most recent rows.

Recent rows are stored in a table because a per-key stateful function would send all rows of a hot
series to a single task.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
)

from tillcast.columns import HISTORY_ROWS, LABEL, SALES_KEY, SALES_COLUMNS, SERIES_KEY
from tillcast.functions.cleaning import all_not_null
from tillcast.functions.history import next_row_columns
from tillcast.functions.metrics import HALF_A_CENT
from tillcast.operators.features import series_order, with_history_features
from tillcast.operators.ordering import latest_rows
from tillcast.operators.skew import skew_join
from tillcast.session import run_concurrently
from tillcast.sources.batch_tables import AppendTable, KeyedTable, keep_latest_by_key
from tillcast.sources.layouts import SALES
from tillcast.sources.storage import materialize, output_folder
from tillcast.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_table_stream,
    run_batches,
)

log = logging.getLogger(__name__)

ARRIVAL_ORDER = ("received_at", "sale_id")
RECENT_ROWS = 13


def _with_features(series: DataFrame) -> DataFrame:
    latest = col("latest")
    features = next_row_columns(latest[LABEL])
    return series.withColumns({"last_date": latest[0]["week_date"]} | features)


def _combine_series(parts: DataFrame) -> DataFrame:
    newest_first = sort_array(flatten(collect_list("latest")), asc=False)
    return _with_features(
        parts.groupBy(*SERIES_KEY).agg(
            F.sum("n_rows").alias("n_rows"),
            F.slice(newest_first, 1, HISTORY_ROWS).alias("latest"),
        )
    )


def series_features_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the output table of `stream_series_features`."""
    return KeyedTable(spark, f"{output_dir}/series_features", _combine_series)


def stream_series_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update the lag and rolling features for each series' next week as sales arrive.

    A series' latest 52 rows are always among the latest 52 of their own batches, so late rows can
    be merged in order without reading older history.
    """
    table = series_features_table(spark, output_folder(spark, output_dir))

    def update_features(batch_df: DataFrame, batch_id: int) -> None:
        valid_rows = batch_df.filter(all_not_null(SALES_KEY))
        row_counts = valid_rows.groupBy(*SERIES_KEY).agg(count("*").alias("n_rows"))
        latest = latest_rows(
            valid_rows, SERIES_KEY, series_order(valid_rows), LABEL, HISTORY_ROWS
        )
        table.upsert(
            _with_features(row_counts.join(latest, list(SERIES_KEY))), batch_id
        )

    stream = read_table_stream(spark, input_dir, SALES, pace)
    run_batches(stream, update_features, f"{table.path}_checkpoint", pace)
    return table.read().drop("latest")


def _detect_spikes(df: DataFrame, new_rows: DataFrame, deviations: float) -> DataFrame:
    with_stats = with_history_features(
        df, order=ARRIVAL_ORDER, lags=(), windows=[RECENT_ROWS], outline=new_rows
    )
    mean = col(f"rolling_mean_{RECENT_ROWS}")
    stddev = col(f"rolling_std_{RECENT_ROWS}")
    is_spike = F.abs(col(LABEL) - mean) > deviations * stddev + HALF_A_CENT
    return with_stats.filter(col("is_new") & is_spike).select(
        *SALES_COLUMNS, mean.alias("recent_mean"), stddev.alias("recent_std")
    )


def stream_spike_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    deviations: float = 4.0,
) -> DataFrame:
    """Flag sales amounts that are outliers relative to the previous 13 received for their series.

    Batches must arrive in `received_at` order; rows within a batch may be unordered. A row older
    than its series' latest stored row cannot be scored, as its preceding rows are not retained.
    It is counted in a warning and written to `out_of_order`, but is still used as history.
    """
    base_dir = output_folder(spark, output_dir)
    alerts_table = AppendTable(spark, f"{base_dir}/spike_alerts")
    state_table = KeyedTable(
        spark, f"{base_dir}/recent_amounts", keep_latest_by_key(*SERIES_KEY)
    )
    late_rows_table = AppendTable(spark, f"{base_dir}/out_of_order")

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = new_rows = batch_df.filter(all_not_null([*SERIES_KEY, LABEL])).withColumn(
            "is_new", lit(True)
        )
        if state_table.last_batch(before=batch_id) is not None:
            state = materialize(
                state_table.read(
                    batch_id, materialize(new_rows.select(*SERIES_KEY).distinct())
                )
            )
            latest_arrivals = state.select(
                *SERIES_KEY, col("latest")[0].dropFields(LABEL).alias("newest")
            )
            is_in_order = coalesce(struct(*ARRIVAL_ORDER) >= col("newest"), lit(True))
            df = skew_join(
                new_rows, latest_arrivals, SERIES_KEY, unique="right"
            ).withColumn("is_new", is_in_order)
            late_rows = df.filter("NOT is_new").select(*SALES_COLUMNS, "received_at")
            if late_count := late_rows.count():
                log.warning(
                    "%d rows are out of order and not judged: see %s",
                    late_count,
                    late_rows_table.path,
                )
                late_rows_table.append(late_rows, batch_id)
            history = state.select(
                *SERIES_KEY, inline("latest"), lit(False).alias("is_new")
            )
            df = df.drop("newest").unionByName(history, allowMissingColumns=True)
        latest = latest_rows(df, SERIES_KEY, ARRIVAL_ORDER, LABEL, RECENT_ROWS)
        writes = [
            lambda: alerts_table.append(
                _detect_spikes(df, new_rows, deviations), batch_id
            ),
            partial(state_table.upsert, latest, batch_id),
        ]
        run_concurrently(spark, writes)

    stream = read_table_stream(spark, input_dir, SALES, pace, needs=["received_at"])
    run_batches(stream, score_batch, f"{alerts_table.path}_checkpoint", pace)
    return alerts_table.read()
