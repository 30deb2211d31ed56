"""Calendar, lag and rolling features for panel data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lag, lit, when

from tillcast.columns import (
    COVARIATES,
    FEATURES,
    HISTORY_FEATURES,
    HISTORY_ROWS,
    LABEL,
    LAGS,
    ROW_IDS,
    SALES_KEY,
    SALES_COLUMNS,
    SERIES_KEY,
    WINDOWS,
)
from tillcast.functions.calendar import calendar_columns
from tillcast.functions.cleaning import all_not_null
from tillcast.functions.history import history_columns
from tillcast.operators.ordering import with_lookback_columns
from tillcast.operators.panel import (
    SkewProxies,
    find_hot_stores,
    join_covariates,
    join_stores,
    build_skew_proxies,
)
from tillcast.operators.skew import BUCKET_COLUMN, skew_join
from tillcast.sources.tables import Inputs


def row_id_columns(df: DataFrame) -> list[str]:
    """Return the row ID columns present in `df`. Tables with unique keys need none."""
    return [name for name in ROW_IDS if name in df.columns]


def series_order(df: DataFrame) -> list[str]:
    """Return the sort columns for a series: the date, then row IDs as tiebreakers."""
    return ["week_date", *row_id_columns(df)]


def with_calendar_features(df: DataFrame, date_col: str = "week_date") -> DataFrame:
    """Add the seven calendar features."""
    return df.withColumns(calendar_columns(date_col))


def with_history_features(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    order: Sequence[str] | None = None,
    value_col: str = LABEL,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
    *,
    also: Callable[[WindowSpec], dict[str, Column]] | None = None,
    complete_only: bool = False,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add `lag_k`, `rolling_mean_w` and `rolling_std_w`, sorting each series once.

    Offsets are in rows, not weeks, and exclude the current row. Rows with a null key belong to no
    series and get nulls; `complete_only` drops rows with any null history feature. `also` adds
    extra columns over the same window and lookback. `outline` is a proxy for hot key detection.
    """
    offsets = sorted({*lags, *range(1, max(windows, default=0) + 1)})
    lag_names = {offset: f"_back_{offset}" for offset in offsets}

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        lag_cols = {
            name: lag("_amount", offset).over(window)
            for offset, name in lag_names.items()
        }
        return lag_cols | (also(window) if also else {})

    masked = df.withColumn("_amount", when(all_not_null(keys), col(value_col)))
    lagged = with_lookback_columns(
        masked, keys, order or series_order(df), offsets[-1], build_lag_columns, outline
    )
    if complete_only:
        # Filtering on the derived features instead would make Spark compute each of them twice.
        lagged = lagged.dropna(subset=list(lag_names.values()))
    features = history_columns(lambda offset: lagged[lag_names[offset]], lags, windows)
    return lagged.withColumns(features).drop("_amount", *lag_names.values())


def drop_incomplete(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Drop rows with a missing value in any column not in `ignore`, even one no model uses."""
    return df.dropna(subset=[name for name in df.columns if name not in ignore])


def _rows_with_full_history(inputs: Inputs, proxies: SkewProxies) -> DataFrame:
    """Return panel rows with complete history features, for stores in the stores table.

    Covariates too large to broadcast are colocated with the series, so sales are shuffled only
    once, before the join widens them. Only hot stores are joined first and sorted afterwards.
    """
    sales, covariates, stores = inputs

    def build_with_skew_join(sales: DataFrame) -> DataFrame:
        enriched = join_covariates(sales, covariates, proxies)
        panel = join_stores(enriched, stores, "inner", proxies.panel)
        return with_history_features(
            panel, complete_only=True, outline=proxies.panel.dropna()
        )

    def build_with_colocated_join(sales: DataFrame, covariates: DataFrame) -> DataFrame:
        matched_sales = join_stores(
            sales.drop("received_at"), stores, "inner", proxies.sales
        )
        panel = join_covariates(matched_sales, covariates, proxies, bundled=True)
        keys = (*SERIES_KEY, BUCKET_COLUMN)
        empty_proxy = panel.limit(0)
        return with_history_features(
            panel, keys, complete_only=True, outline=empty_proxy
        ).drop(BUCKET_COLUMN)

    # A numeric key can match several string representations, which only a regular join handles.
    same_key_type = (
        sales.schema["store_id"].dataType == covariates.schema["store_id"].dataType
    )
    if not (proxies.all_readings and same_key_type):
        return build_with_skew_join(sales)
    hot_stores = find_hot_stores(proxies)
    if hot_stores is None:
        return build_with_colocated_join(sales, covariates)
    hot_stores = broadcast(hot_stores)
    regular_inputs = (
        table.join(hot_stores, "store_id", "left_anti") for table in (sales, covariates)
    )
    return build_with_colocated_join(*regular_inputs).unionByName(
        build_with_skew_join(sales.join(hot_stores, "store_id", "left_semi"))
    )


def build_complete_rows(
    inputs: Inputs, proxies: SkewProxies | None = None
) -> DataFrame:
    """Return the keys, label and 24 features of panel rows with no nulls outside the covariates.

    Two kinds of rows are filtered before the window, since they are in no remaining row's
    lookback: those with a null key, which sort last or are in no series, and those of a store with
    missing attributes. Store attributes are therefore never shuffled.
    """
    sales = inputs.sales.filter(all_not_null(SALES_KEY))
    valid_stores = drop_incomplete(inputs.stores).select("store_id")
    proxies = proxies or build_skew_proxies(sales, inputs.covariates)
    with_history = _rows_with_full_history(
        Inputs(sales, inputs.covariates, valid_stores), proxies
    )
    complete = drop_incomplete(
        with_history, ignore=[*ROW_IDS, *COVARIATES, *HISTORY_FEATURES]
    )
    return with_calendar_features(complete).select(
        *row_id_columns(with_history), *SALES_KEY, LABEL, *FEATURES
    )


def compute_history_changes(
    stored: DataFrame, new_rows: DataFrame, outline: DataFrame
) -> DataFrame:
    """Compute lag and rolling features for the rows affected by `new_rows`, with an `outcome`.

    Every new row is 'inserted'. A stored row is 'updated' if a new row falls within its lookback
    window. Series without new rows are not sorted again.
    """
    changed_keys = new_rows.select(*SERIES_KEY).distinct()
    existing = stored.select(*SALES_COLUMNS)
    history = skew_join(
        existing, changed_keys, SERIES_KEY, "inner", unique="right", outline=outline
    )
    combined = history.withColumn("_new", lit(False)).unionByName(
        new_rows.select(*SALES_COLUMNS, lit(True).alias("_new"))
    )

    def flag_shifted(window: WindowSpec) -> dict[str, Column]:
        return {"_shifted": F.max("_new").over(window.rowsBetween(-HISTORY_ROWS, -1))}

    outcome = when(col("_new"), "inserted").otherwise("updated")
    affected = with_history_features(
        combined, also=flag_shifted, outline=outline
    ).filter("_new OR _shifted")
    return affected.select(*SALES_COLUMNS, *HISTORY_FEATURES, outcome.alias("outcome"))
