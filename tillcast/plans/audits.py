"""Reports on data quality issues in the inputs and their impact on the feature table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    expr,
    greatest,
    isnull,
    lit,
    when,
)

from tillcast.columns import (
    PASSTHROUGH_COLUMNS,
    FEATURES,
    HISTORY_FEATURES,
    HISTORY_ROWS,
    LABEL,
    LAGS,
    SALES_KEY,
    SERIES_KEY,
    STORE_WEEK_KEY,
)
from tillcast.functions.cleaning import all_not_null
from tillcast.functions.reshape import unpivot_cases
from tillcast.operators.features import (
    build_complete_rows,
    series_order,
    with_history_features,
)
from tillcast.operators.ordering import with_lookback_columns
from tillcast.operators.panel import (
    HOLIDAY_FLAG_TYPES,
    ensure_columns,
    join_inputs,
    build_skew_proxies,
    weighted_readings,
)
from tillcast.operators.skew import split_by_hot_keys, estimate_num_partitions
from tillcast.operators.split import split_by_time
from tillcast.operators.weekly import with_week_number
from tillcast.session import run_concurrently
from tillcast.sources.layouts import SALES
from tillcast.sources.storage import small_table
from tillcast.sources.tables import read_inputs, read_sales, require_columns

LATE_AFTER_DAYS = 7
ROW_AUDIT_SCHEMA = (
    "sales_rows bigint, joined_rows bigint, dropped_rows bigint, kept_rows bigint, "
    "cutoff_date date, train_rows bigint, test_rows bigint, n_features int"
)


def row_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the input, joined, dropped, kept, training and test rows."""
    inputs = read_inputs(spark, input_dir)
    panel_size = weighted_readings(inputs.sales, inputs.covariates).agg(F.sum("weight"))
    sales_rows, joined_rows, split = run_concurrently(
        spark,
        [
            inputs.sales.count,
            lambda: panel_size.first()[0] or 0,
            lambda: split_by_time(build_complete_rows(inputs)),
        ],
    )
    kept_rows = split.timeline.rows
    counts = (sales_rows, joined_rows, joined_rows - kept_rows, kept_rows)
    split_stats = (split.cutoff, split.train_rows, split.test_rows)
    return small_table(
        spark, [(*counts, *split_stats, len(FEATURES))], ROW_AUDIT_SCHEMA
    )


def input_key_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count null, duplicate and unmatched keys, missing amounts and conflicting holiday flags.

    Sales and covariates are unioned and counted per store and date, in partitions of bounded size,
    so the join fan-out from duplicate keys is computed from counts and never materialized.
    """
    sales, covariates, stores = read_inputs(spark, input_dir)
    is_holiday = col("is_holiday") != 0
    is_sale = col("is_sale")
    key_aggs = {
        "sold": count_if(is_sale),
        "sold_holiday": count_if(is_sale & is_holiday),
        "sold_ordinary": count_if(is_sale & ~is_holiday),
        "no_amount": count_if("unpriced"),
        "null_key": count_if(is_sale & ~all_not_null(SALES_KEY)),
        "repeats": when(all_not_null(SALES_KEY), count_if(is_sale) - 1),
        "read": count_if(~is_sale),
        "read_holiday": count_if(~is_sale & is_holiday),
        "read_ordinary": count_if(~is_sale & ~is_holiday),
    }

    def count_by_store_week(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*SALES_KEY)
            .agg(*(count.alias(name) for name, count in key_aggs.items()))
            .groupBy(*STORE_WEEK_KEY)
            .agg(*(F.sum(name).alias(name) for name in key_aggs))
        )

    sales_keys = ensure_columns(sales, HOLIDAY_FLAG_TYPES).selectExpr(
        *SALES_KEY, "is_holiday", f"{LABEL} IS NULL AS unpriced", "true AS is_sale"
    )
    covariate_keys = ensure_columns(covariates, HOLIDAY_FLAG_TYPES).selectExpr(
        *STORE_WEEK_KEY, "is_holiday", "false is_sale"
    )
    unioned = sales_keys.unionByName(covariate_keys, allowMissingColumns=True)
    cold, hot = split_by_hot_keys(unioned, STORE_WEEK_KEY)
    counts = count_by_store_week(
        cold.repartition(estimate_num_partitions(unioned), *STORE_WEEK_KEY)
    )
    if hot is not None:
        counts = counts.unionByName(count_by_store_week(hot))
    duplicate_readings = greatest(col("read") - 1, lit(0))
    findings = {
        "sales_null_key": col("null_key"),
        "covariate_null_key": when(~all_not_null(STORE_WEEK_KEY), col("read")),
        "sales_repeated_key": col("repeats"),
        "covariate_repeated_key": when(
            all_not_null(STORE_WEEK_KEY), duplicate_readings
        ),
        "sales_missing_amount": col("no_amount"),
        "sales_without_covariates": when(col("read") == 0, col("sold")),
        "sales_unlisted_store": col("sold"),
        "join_added_rows": col("sold") * duplicate_readings,
        "holiday_conflict": expr(
            "sold_holiday * read_ordinary + sold_ordinary * read_holiday"
        ),
    }
    return (
        counts.groupBy("store_id")
        .agg(*(F.sum(n_rows).alias(name) for name, n_rows in findings.items()))
        .join(stores.select("store_id", lit(True).alias("listed")), "store_id", "left")
        .withColumn("sales_unlisted_store", expr("if(listed, 0, sales_unlisted_store)"))
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in findings))
        .unpivot([], list(findings), "finding", "n_rows")
    )


def drop_reasons(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count, per column, the panel rows where it is null and those where it is the only null.

    High `sole_rows` on a column that no model uses means training rows are dropped unnecessarily.
    """
    inputs = read_inputs(spark, input_dir)
    # Reduce store attributes to presence flags to avoid shuffling long strings.
    attributes = inputs.stores.drop("store_id").columns
    stores = inputs.stores.withColumns(
        {c: when(col(c).isNotNull(), True) for c in attributes}
    )
    skew_proxies = build_skew_proxies(inputs.sales, inputs.covariates)
    joined = join_inputs(inputs._replace(stores=stores), skew_proxies)
    panel = with_history_features(joined, outline=skew_proxies.panel)

    columns = (*SALES_KEY, LABEL, *PASSTHROUGH_COLUMNS, *HISTORY_FEATURES)
    null_flags = {
        name: isnull(name) if name in panel.columns else lit(False) for name in columns
    }
    has_single_null = sum(col(name).cast("int") for name in columns) == 1
    counts = {
        name: {
            "null_rows": count_if(name),
            "sole_rows": count_if(col(name) & col("alone")),
        }
        for name in columns
    }
    flagged = panel.withColumns(null_flags).withColumn("alone", has_single_null)
    return flagged.select(unpivot_cases("column_name", counts))


def series_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the length and gaps of each series, to identify which can be modelled.

    Weeks end on Monday. `rows_past_warmup` counts the rows after the 52-row lag warm-up period.
    """
    weeks = (
        with_week_number(read_sales(spark, input_dir), SERIES_KEY)
        .groupBy(*SERIES_KEY, "week")
        .agg(
            F.min("week_date").alias("first_date"),
            F.max("week_date").alias("last_date"),
            F.count("*").alias("n_rows"),
        )
    )
    gap = (
        col("week")
        - F.lag("week").over(Window.partitionBy(*SERIES_KEY).orderBy("week"))
        - 1
    )
    return (
        weeks.withColumn("gap", coalesce(gap, lit(0)).cast("bigint"))
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_weeks"),
            F.sum("gap").alias("missing_weeks"),
            F.max("gap").alias("longest_gap"),
        )
        .withColumn("rows_past_warmup", greatest(col("n_rows") - HISTORY_ROWS, lit(0)))
    )


def lag_reach_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count per store how often a lag of k rows spans less or more than k weeks.

    Gaps lengthen a lag and duplicates shorten it; either way `lag_52` is no longer the same week
    last year.
    """
    sales = read_sales(spark, input_dir).filter(all_not_null(SALES_KEY))

    def build_lag_dates(window: WindowSpec) -> dict[str, Column]:
        return {f"date_{lag}": F.lag("week_date", lag).over(window) for lag in LAGS}

    lag_spans = {lag: {"days": datediff("week_date", f"date_{lag}")} for lag in LAGS}
    days = col("days")
    expected_days = col("lag_rows") * 7
    return (
        with_lookback_columns(
            sales, SERIES_KEY, series_order(sales), max(LAGS), build_lag_dates
        )
        .select("store_id", unpivot_cases("lag_rows", lag_spans))
        .filter(days.isNotNull())
        .groupBy("store_id", "lag_rows")
        .agg(
            F.count("*").alias("n_pairs"),
            count_if(days == expected_days).alias("exact_pairs"),
            count_if(days < expected_days).alias("shorter_pairs"),
            count_if(days > expected_days).alias("longer_pairs"),
            F.max(days).alias("max_days"),
        )
    )


def late_arrival_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report late-arriving, resent and corrected sales records per store.

    A row is late if it arrives more than a week after its date. A subsequent row for the same
    department and date is a resend if it matches the previous amount, and otherwise a correction.
    """
    sales = read_sales(spark, input_dir).filter(all_not_null(SALES_KEY))
    require_columns(sales, ["received_at"], SALES.table)

    def compare_to_previous(window: WindowSpec) -> dict[str, Column]:
        return {
            "repeat": col("week_date") == F.lag("week_date").over(window),
            "unchanged": col(LABEL).eqNullSafe(F.lag(LABEL).over(window)),
        }

    delay_days = datediff(col("received_at").cast("date"), "week_date")
    return (
        with_lookback_columns(
            sales,
            SERIES_KEY,
            ["week_date", "received_at", "sale_id"],
            1,
            compare_to_previous,
        )
        .groupBy("store_id")
        .agg(
            F.count("*").alias("n_rows"),
            count_if(delay_days > LATE_AFTER_DAYS).alias("late_rows"),
            F.max(delay_days).alias("max_delay_days"),
            count_if(col("repeat") & col("unchanged")).alias("resent_rows"),
            count_if(col("repeat") & ~col("unchanged")).alias("corrected_rows"),
        )
    )
