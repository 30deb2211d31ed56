"""Feature generation on inputs too large to broadcast: same results, one shuffle of the sales."""

import re

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_tables_equal,
    run_reference_sql,
    get_physical_plan,
    settings,
)
from tillcast.operators.features import build_complete_rows
from tillcast.operators.skew import HOT_ROWS_SETTING, colocated_join
from tillcast.plans.preparation import feature_table
from tillcast.sources.storage import CODEC_SETTING, write_table
from tillcast.sources.tables import read_inputs

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_no_shuffle_between_join_and_window(spark, awkward_dir):
    with settings(spark, NO_BROADCAST):
        plan = get_physical_plan(build_complete_rows(read_inputs(spark, awkward_dir)))
    assert "Exchange" not in re.search(r"Window \[.*?Join", plan, re.DOTALL)[0]


@pytest.mark.parametrize("hot_rows", ["10000", "200", "125"])
def test_colocated_join_preserves_features(spark, awkward_dir, hot_rows):
    with settings(spark, NO_BROADCAST | {HOT_ROWS_SETTING: hot_rows}):
        assert_tables_equal(
            feature_table(spark, awkward_dir),
            run_reference_sql(awkward_dir, "feature_table"),
        )


def test_colocated_join_splits_skewed_group_by_member_key(spark):
    left = spark.range(600).selectExpr(
        "id", "id div 500 AS g", "id % 7 AS day", "id % 40 AS m"
    )
    right = spark.range(15).selectExpr(
        "id AS r", "nullif(id % 3, 2) g", "nullif(id % 4, 3) day"
    )
    with settings(spark, {HOT_ROWS_SETTING: "100"}):
        joined = colocated_join(left, right, ["g", "day"], "m", None)
    expected = left.join(right, ["g", "day"], "left")
    assert_tables_equal(joined.select(expected.columns), expected)
    buckets = joined.filter("g = 0").select("m", "_bundle").distinct().collect()
    assert (len(buckets), len({bucket for _, bucket in buckets})) == (40, 5)


@pytest.mark.parametrize(
    "chosen, codec", [({}, "ZSTD"), ({CODEC_SETTING: "gzip"}, "GZIP")]
)
def test_compression_defaults_to_zstd_and_is_configurable(
    spark, tmp_path, chosen, codec
):
    with settings(spark, chosen):
        write_table(spark.range(0, 9, 1, 1), str(tmp_path))
    (file,) = tmp_path.glob("part-*")
    assert pq.read_metadata(file).row_group(0).column(0).compression == codec
