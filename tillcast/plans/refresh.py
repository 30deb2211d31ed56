"""Weekly refresh pipeline, from file ingestion to published forecasts."""

import zlib
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillcast.columns import FEATURES, LABEL, SERIES_KEY
from tillcast.models.linear import solve
from tillcast.models.moments import compute_moments
from tillcast.models.outlook import forecast_ahead, series_ends
from tillcast.models.persistence import moments_table, read_moments, save_best_model
from tillcast.operators.csv_parsing import absent_fields
from tillcast.operators.panel import medians_table, read_medians
from tillcast.plans.ingest import load_files, merge_files, table_dialect
from tillcast.plans.preparation import build_features
from tillcast.session import run_concurrently
from tillcast.sources.deliveries import delivery_paths
from tillcast.sources.layouts import LAYOUTS, Layout
from tillcast.sources.storage import (
    fingerprint,
    materialize,
    output_folder,
    publish,
    run_once,
    small_table,
    write_table,
)
from tillcast.sources.tables import (
    Inputs,
    merged_table,
    read_inputs,
    read_sales,
    require_paths,
    table_location,
)


@dataclass(frozen=True)
class RefreshPipeline:
    """The stages of a refresh. Each reads only persisted data, so a run can resume at any stage.

    Merged tables and forecasts are published to `folder`, which is shared across runs. All other
    output goes to the `run` folder, including pointers to this run's merged table versions.
    """

    spark: SparkSession
    input_dir: str
    files: str
    folder: str
    run: str

    def load(self, date_formats: str) -> None:
        dialect = table_dialect(read_sales(self.spark, self.input_dir), date_formats)
        load_files(self.spark, self.files, LAYOUTS, f"{self.run}/files", dialect)

    def merge(self, layout: Layout) -> None:
        file_rows = self.spark.read.parquet(f"{self.run}/files/{layout.table}")
        version = merge_files(self.input_dir, file_rows, layout, self.folder)
        version_pointer = small_table(self.spark, [(version.path,)], "path string")
        write_table(version_pointer, f"{self.run}/versions/{layout.table}")

    def merged(self) -> Inputs:
        def read(layout: Layout) -> DataFrame:
            (path,) = self.spark.read.parquet(
                f"{self.run}/versions/{layout.table}"
            ).first()
            table = merged_table(self.spark, self.folder, layout)
            return table.read(table.version(path)).select(layout.names)

        return Inputs(
            *run_concurrently(self.spark, (partial(read, layout) for layout in LAYOUTS))
        )

    def features(self) -> None:
        # Drop columns missing from both the table and all files, or every row would be incomplete.
        missing_cols = set(
            absent_fields(self.spark.read.parquet(f"{self.run}/files/file_report"))
        )
        pairs = zip(self.merged(), read_inputs(self.spark, self.input_dir), strict=True)
        inputs = Inputs(
            *(merged.drop(*missing_cols - set(base.columns)) for merged, base in pairs)
        )
        _, medians = build_features(inputs, self.run)
        write_table(medians_table(self.spark, medians), f"{self.run}/fill_values")

    def fit(self) -> None:
        features = self.spark.read.parquet(f"{self.run}/feature_table")
        moments = compute_moments(features, [*FEATURES, LABEL])
        write_table(moments_table(self.spark, moments), f"{self.run}/moments")
        if moments.rows:
            medians = read_medians(self.spark.read.parquet(f"{self.run}/fill_values"))
            save_best_model(
                solve(moments).as_model(), self.run, "linear", medians=medians
            )

    def forecast(self) -> None:
        sales, covariates, _ = self.merged()
        medians = read_medians(self.spark.read.parquet(f"{self.run}/fill_values"))
        moments = read_moments(self.spark.read.parquet(f"{self.run}/moments"))
        series_tails = materialize(series_ends(sales, covariates))
        series_lengths = sales.groupBy(*SERIES_KEY).agg(
            count("*").alias("history_rows")
        )
        forecasts = (
            forecast_ahead(series_tails, covariates, medians, solve(moments), weeks=1)
            .filter(lit(moments.rows > 0))
            .join(series_lengths, list(SERIES_KEY))
            .select(*SERIES_KEY, "history_rows", "forecast_date", "pred")
        )
        publish(
            write_table(forecasts, f"{self.run}/forecasts"), f"{self.folder}/forecasts"
        )


def weekly_refresh_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files: str | None = None,
    date_formats: str = "",
) -> DataFrame:
    """Merge the new files, rebuild the features, refit and publish next week's forecasts.

    The run ID is derived from a fingerprint of the input files. Rerunning on the same files skips
    completed stages, while changed files start a new run. Intervening runs do not affect a rerun.
    """
    folder = output_folder(spark, output_dir)
    files = files or input_dir
    table_paths = [table_location(spark, input_dir, layout) for layout in LAYOUTS]
    sources = [*table_paths, *delivery_paths(spark, files)]
    require_paths(spark, sources)
    run_dir = f"{folder}/runs/{fingerprint(spark, sources)}-{zlib.crc32(date_formats.encode()):X}"
    pipeline = RefreshPipeline(spark, input_dir, files, folder, run_dir)

    run_once(spark, f"{run_dir}/done/load", partial(pipeline.load, date_formats))
    merge_tasks = (
        partial(
            run_once,
            spark,
            f"{run_dir}/done/{layout.table}",
            partial(pipeline.merge, layout),
        )
        for layout in LAYOUTS
    )
    run_concurrently(spark, merge_tasks)
    run_once(spark, f"{run_dir}/done/features", pipeline.features)
    run_once(spark, f"{run_dir}/done/fit", pipeline.fit)
    run_once(spark, f"{run_dir}/done/forecast", pipeline.forecast)
    return spark.read.parquet(f"{run_dir}/forecasts")
