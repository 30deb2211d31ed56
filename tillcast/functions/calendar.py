"""Calendar features and Monday-ending weeks, independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    col,
    date_from_unix_date,
    dayofmonth,
    expr,
    last_day,
    month,
    quarter,
    timestamp_seconds,
    unix_date,
    weekday,
    weekofyear,
    year,
)

# 1970-01-05, the Monday that ends week 0, in days since the epoch.
FIRST_MONDAY = 4


def calendar_columns(date_col: str = "week_date") -> dict[str, Column]:
    """Return seven calendar features for a date column, using ISO weeks and Monday = 0."""
    return {
        "year": year(date_col),
        "month": month(date_col),
        "weekofyear": weekofyear(date_col),
        "dayofweek": weekday(date_col),
        "is_month_start": (dayofmonth(date_col) == 1).cast("int"),
        "is_month_end": (col(date_col) == last_day(date_col)).cast("int"),
        "quarter": quarter(date_col),
    }


def week_number(date_col: str) -> Column:
    """Return the sequential number of the Tuesday-to-Monday week containing the date."""
    return ceil((unix_date(date_col) - FIRST_MONDAY) / 7).cast("int")


def week_end(week_num: Column) -> Column:
    """Return the Monday that ends the given week."""
    return date_from_unix_date(week_num * 7 + FIRST_MONDAY)


def utc_ntz_to_timestamp(ntz_col: str) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to TIMESTAMP. A plain cast would apply the session time zone."""
    since_epoch = col(ntz_col) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_seconds(since_epoch.cast("decimal(20, 6)"))
