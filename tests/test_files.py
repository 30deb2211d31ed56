"""Tests for reading CSV files from disk, merging them into tables and the weekly refresh."""

import os
from pathlib import Path

import pytest

from tests import chain
from tillcast.plans.refresh import weekly_refresh_run


def write_input_file(folder, name, content, mtime=None):
    path = Path(folder, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes((content or "").encode())
    if mtime:
        os.utime(path, (mtime, mtime))


def test_weekly_refresh_runs_without_optional_columns(spark, tmp_path):
    tables = chain.make_edge_case_tables()
    required_cols = {
        "dept_sales": range(5),
        "store_covariates": range(3),
        "stores": range(1),
    }
    minimal_tables = {
        name: chain.as_table(name, tables[name]).select(required_cols[name])
        for name in required_cols
    }
    write_input_file(tmp_path / "files", "stores.csv", "Store\n5")
    input_dir = chain.write_tables(tmp_path / "tables", minimal_tables)
    assert (
        weekly_refresh_run(spark, input_dir, files=str(tmp_path / "files")).count() > 0
    )
