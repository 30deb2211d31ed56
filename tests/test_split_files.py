"""Tests for the stored train and test sets."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support import assert_tables_equal, run_reference_sql
from tillcast.plans.preparation import time_split
from tillcast.sources import storage


def test_time_split_stores_rows_only_in_train_and_test_tables(spark, awkward_dir, out):
    files = time_split(spark, awkward_dir, out).inputFiles()
    assert {Path(file).parent.name for file in files} == {"train", "test"}
    assert {path.name for path in Path(out).iterdir()} == {"train", "test"}
    expected = spark.createDataFrame(run_reference_sql(awkward_dir, "time_split"))
    for name in ("train", "test"):
        expected_subset = expected.filter(expected.subset == name).drop(
            "subset", "cutoff_date"
        )
        assert storage.is_complete(spark, f"{out}/{name}")
        assert_tables_equal(spark.read.parquet(f"{out}/{name}"), expected_subset)


def test_table_is_incomplete_until_all_staged_files_are_moved(spark, out, monkeypatch):
    storage.write_table(spark.range(3), staging_dir := storage.scratch_folder(spark))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "move", Mock(side_effect=OSError))
        storage.assemble_table(spark.range(2), [staging_dir], out)
    assert not storage.is_complete(spark, out)
    assert storage.assemble_table(spark.range(2), [staging_dir], out).count() == 5
