"""Column names for the keys, the label and the model features."""

SERIES_KEY = ("store_id", "dept_id")
STORE_WEEK_KEY = ("store_id", "week_date")
SALES_KEY = ("store_id", "dept_id", "week_date")
ROW_IDS = ("sale_id", "reading_id")
LABEL = "weekly_sales"

SALES_COLUMNS = ("sale_id", *SALES_KEY, LABEL)
PANEL_ROW = (*ROW_IDS, *SALES_KEY, LABEL)

LAGS = (1, 2, 3, 4, 12, 52)
WINDOWS = (3, 7, 13)
HISTORY_ROWS = max(*LAGS, *WINDOWS)
WEEKS_PER_YEAR = 52

CALENDAR_FEATURES = (
    "year",
    "month",
    "weekofyear",
    "dayofweek",
    "is_month_start",
    "is_month_end",
    "quarter",
)
# Calendar features used as partition columns for the feature table.
PERIOD_KEY = ("year", "quarter")
COVARIATES = ("temperature", "fuel_price", "cpi", "unemployment")
LAG_FEATURES = tuple(f"lag_{lag}" for lag in LAGS)
ROLLING_FEATURES = tuple(
    f"rolling_{stat}_{window}" for stat in ("mean", "std") for window in WINDOWS
)
HISTORY_FEATURES = (*LAG_FEATURES, *ROLLING_FEATURES)
FEATURES = (*CALENDAR_FEATURES, "is_holiday", *COVARIATES, *HISTORY_FEATURES)

# Names and types of columns that are passed through in the panel but not used by any model.
PASSTHROUGH_COLUMNS = {
    "promo_spend": "double",
    "store_name": "string",
    "store_format": "string",
    "floor_area": "bigint",
}
