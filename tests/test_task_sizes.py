"""Stages that hold rows in memory scale their task count with the input to bound task size."""

import re

import pytest

from tests.support import (
    assert_tables_equal,
    run_reference_sql,
    get_physical_plan,
    settings,
)
from tillcast.catalog import JOBS
from tillcast.operators import skew
from tillcast.sources.tables import read_sales


def test_key_audit_bounds_partition_size_and_isolates_hot_keys(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(skew, "TASK_ROWS", read_sales(spark, awkward_dir).count() // 10)
    with settings(spark, {skew.HOT_ROWS_SETTING: "4"}):
        audit = JOBS["input_key_audit"](spark, awkward_dir)
    assert_tables_equal(audit, run_reference_sql(awkward_dir, "input_key_audit"))
    (num_partitions,) = re.findall(
        r"(\d+)\), REPARTITION_BY_NUM", plan := get_physical_plan(audit)
    )
    assert int(num_partitions) > 10 and "LeftSemi" in plan
