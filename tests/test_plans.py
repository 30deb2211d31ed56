"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from pathlib import Path

import pytest

from tests.support import get_physical_plan, settings
from tillcast.catalog import JOBS
from tillcast.operators import panel, skew
from tillcast.operators.features import build_complete_rows
from tillcast.plans.preparation import build_split
from tillcast.sources.tables import read_inputs

# The JVM interprets, rather than compiles, any method with more bytecode than this.
JIT_LIMIT = 8000


def count_shuffles(plan):
    return len(re.findall(r"(?<![a-z])Exchange ", plan))


@pytest.mark.parametrize(
    "name, count",
    [
        ("calendar_features", 0),
        ("joined_panel", 0),
        ("rolling_features", 1),
        ("series_autocorrelation", 1),
        ("series_coverage", 2),
    ],
)
def test_jobs_avoid_python_udfs_and_extra_shuffles(spark, awkward_dir, name, count):
    plan = get_physical_plan(JOBS[name](spark, awkward_dir))
    assert count_shuffles(plan) == count
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_features_use_one_shuffle_and_one_window(spark, awkward_dir):
    plan = get_physical_plan(build_complete_rows(read_inputs(spark, awkward_dir)))
    assert (count_shuffles(plan), plan.count("Window [")) == (1, 1)
    assert (
        "PushedFilters: [IsNotNull(store_id), IsNotNull(dept_id), IsNotNull(week_date)]"
        in plan
    )


def test_hot_key_detection_scans_each_input_once_without_broadcast(
    spark, awkward_dir, monkeypatch
):
    scanned_tables = []
    original_thinned = skew.thinned

    def thinned_spy(df, *args):
        scanned_tables.extend(
            Path(file).stem for file in df.inputFiles() if "awkward" in file
        )
        return original_thinned(df, *args)

    for module in (skew, panel):
        monkeypatch.setattr(module, "thinned", thinned_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        JOBS["feature_table"](spark, awkward_dir)
        assert sorted(scanned_tables) == ["dept_sales", "store_covariates"]
        plan = get_physical_plan(build_complete_rows(read_inputs(spark, awkward_dir)))
    assert (count_shuffles(plan), plan.count("Window ["), plan.count("FileScan")) == (
        4,
        1,
        3,
    )


def test_holdout_scan_uses_partition_pruning(spark, awkward_dir, out):
    plan = get_physical_plan(build_split(read_inputs(spark, awkward_dir), out).test)
    assert re.search(r"PartitionFilters: \[[^]]*year", plan)


def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir):
    plan = get_physical_plan(JOBS["worst_forecast_misses"](spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan)


def test_no_broadcast_above_size_threshold(spark, awkward_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "Broadcast" not in get_physical_plan(
            JOBS["joined_panel"](spark, awkward_dir)
        )
