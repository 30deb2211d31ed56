"""Helpers for unpivoting columns into rows."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, lit, struct


def unpivot_cases(
    key_col: str, cases: Mapping[str | int, Mapping[str, Column]]
) -> Column:
    """Unpivot multiple value columns into one row per case, with the case key in `key_col`."""
    rows = (
        struct(
            lit(key).alias(key_col),
            *(value.alias(name) for name, value in values.items())
        )
        for key, values in cases.items()
    )
    return inline(array(*rows))
