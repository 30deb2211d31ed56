"""Column expressions for handling missing values and normalising holiday flags."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, lit, lower, nanvl

# Lower-case strings that are parsed as a true holiday flag.
TRUE_STRINGS = ("true", "1", "yes")


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, because Spark aggregates skip null but not NaN."""
    return nanvl(value, lit(None))


def as_flag(value: Column, dtype: str) -> Column:
    """Cast a flag of Spark type `dtype` to int. Strings are not trimmed; nulls are preserved."""
    if dtype == "string":
        return lower(value).isin(*TRUE_STRINGS).cast("int")
    return value.try_cast("int")


def merge_flags(*flags: Column | str) -> Column:
    """Return the maximum of the integer flags, or 0 if all are null."""
    return greatest(*flags, lit(0))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where all the given columns are non-null. Supports Parquet predicate pushdown."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns), lit(True))
