"""Streaming jobs for CSV ingestion, sales corrections and weekly totals."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from tillcast.columns import LABEL, SALES_KEY
from tillcast.functions.calendar import week_end
from tillcast.functions.cleaning import all_not_null, merge_flags
from tillcast.functions.metrics import sales_totals
from tillcast.operators.csv_parsing import (
    accepted_rows,
    check_files,
    parse_lines,
    rejected_lines,
)
from tillcast.operators.weekly import with_week_number
from tillcast.session import run_concurrently
from tillcast.sources.batch_tables import AppendTable, KeyedTable, keep_latest_by_key
from tillcast.sources.deliveries import (
    FILE_COLUMNS,
    FILE_SCHEMA,
    FILE_TABLE,
    from_file_table,
)
from tillcast.sources.layouts import LAYOUTS, SALES
from tillcast.sources.storage import cached, materialize, output_folder
from tillcast.sources.tables import require_columns, table_path
from tillcast.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    make_stateful_handler,
    read_stream,
    read_table_stream,
    run_batches,
    stored_schema,
)


def _ledger_entries(checked_files: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    counts = parsed_lines.groupBy("file_id").agg(
        count_if(col("reason").isNull()).alias("accepted_rows"),
        count("reason").alias("rejected_rows"),
    )
    files = checked_files.select("file_id", "drop_id", "file_name", "status")
    return files.join(counts, "file_id", "left").fillna(
        0, ["accepted_rows", "rejected_rows"]
    )


def ledger_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the `stream_csv_ingest` ledger. Files are recorded once, so no merging is needed."""
    return KeyedTable(
        spark, f"{output_dir}/ledger", lambda entries: entries.drop("batch")
    )


def stream_csv_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Load each incoming CSV file into typed tables once and record its row counts in a ledger.

    The ledger is also used to deduplicate files, so a redelivered file is skipped no matter how
    late it arrives.
    """
    base_dir = output_folder(spark, output_dir)
    ledger = ledger_table(spark, base_dir)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        files, lines = from_file_table(batch_df)
        if ledger.last_batch(before=batch_id) is not None:
            loaded_files = ledger.read(
                batch_id, keys=materialize(batch_df.select("file_id").distinct())
            )
            files = files.join(loaded_files, "file_id", "left_anti")
        with cached(check_files(files)) as checked_files:
            checked_files.count()
            with cached(parse_lines(lines, checked_files, LAYOUTS)) as parsed_lines:
                AppendTable(spark, f"{base_dir}/quarantine").append(
                    rejected_lines(parsed_lines), batch_id
                )
                tables = {
                    layout: AppendTable(spark, f"{base_dir}/{layout.table}")
                    for layout in LAYOUTS
                }
                appends = (
                    partial(table.append, accepted_rows(parsed_lines, layout), batch_id)
                    for layout, table in tables.items()
                )
                run_concurrently(spark, appends)
                ledger.upsert(_ledger_entries(checked_files, parsed_lines), batch_id)

    path = table_path(input_dir, FILE_TABLE)
    stream = read_stream(spark, path, stored_schema(spark, path, FILE_SCHEMA), pace)
    require_columns(stream, [*FILE_COLUMNS, "content"], FILE_TABLE)
    run_batches(stream, ingest_batch, f"{ledger.path}_checkpoint", pace)
    return ledger.read()


def _latest_versions(versions: DataFrame) -> DataFrame:
    latest_version = F.max(struct("received_at", "sale_id", LABEL, "is_holiday"))
    return (
        versions.groupBy(*SALES_KEY)
        .agg(latest_version.alias("winner"), F.sum("n_versions").alias("n_versions"))
        .select(*SALES_KEY, "winner.*", "n_versions")
    )


def latest_sales_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the output table of `stream_latest_sales`."""
    return KeyedTable(spark, f"{output_dir}/latest_sales", _latest_versions)


def stream_latest_sales(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest sales record for each store, department and date as corrections arrive.

    Per-batch results merge the same way as individual rows, so the query is stateless and accepts
    arbitrarily late data. Rows with a null key are written to `null_key_sales`.
    """
    base_dir = output_folder(spark, output_dir)
    table = latest_sales_table(spark, base_dir)
    has_key = all_not_null(SALES_KEY)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        AppendTable(spark, f"{base_dir}/null_key_sales").append(
            batch_df.filter(~has_key), batch_id
        )
        versions = batch_df.filter(has_key).withColumns(
            {"is_holiday": merge_flags("is_holiday"), "n_versions": lit(1)}
        )
        table.upsert(_latest_versions(versions), batch_id)

    stream = read_table_stream(spark, input_dir, SALES, pace, needs=["received_at"])
    run_batches(stream, upsert_batch, f"{table.path}_checkpoint", pace)
    return table.read().select(*SALES_KEY, LABEL, "is_holiday", "sale_id", "n_versions")


def weekly_totals_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the output table of `stream_weekly_totals`."""
    return KeyedTable(
        spark, f"{output_dir}/weekly_totals", keep_latest_by_key("store_id", "week_end")
    )


def stream_weekly_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain sales totals per store and week ending Monday.

    No watermark is set because late rows must always be counted. The state holds two numbers per
    store and week.
    """
    table = weekly_totals_table(spark, output_folder(spark, output_dir))
    totals = (
        with_week_number(read_table_stream(spark, input_dir, SALES, pace), ["store_id"])
        .groupBy("store_id", week_end(col("week")).alias("week_end"))
        .agg(*sales_totals())
    )
    upsert_batch = make_stateful_handler(table.upsert, table.changes.has)
    run_batches(totals, upsert_batch, f"{table.path}_checkpoint", pace, mode="update")
    return table.read()
