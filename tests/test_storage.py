"""Published and micro-batch tables remain consistent when a write fails or is retried."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import collect_sorted_rows
from tillcast.errors import TillcastError
from tillcast.session import run_concurrently
from tillcast.sources.batch_tables import AppendTable, KeyedTable, keep_latest_by_key
from tillcast.sources.storage import (
    materialize,
    publish,
    read_published,
    scratch_scope,
    shared_folder,
    write_table,
)


def make_failing_df(spark):
    return spark.range(0, 8, 1, 2).selectExpr(
        "if(id = 7, raise_error('cut short'), id) AS id"
    )


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())


def test_write_table_overwrites_previous_output_but_not_unrelated_files(
    spark, tmp_path, out
):
    write_table(spark.range(1), out)
    assert write_table(spark.range(2), out).count() == 2

    notes = tmp_path / "notes.txt"
    notes.write_text("keep")
    for path in (tmp_path, notes):
        with pytest.raises(TillcastError, match="not replacing"):
            write_table(spark.range(1), str(path))
    assert notes.read_text() == "keep"


def test_failed_publish_preserves_previous_version(spark, out):
    publish(spark.range(1), out)
    with pytest.raises(Exception, match="cut short"):
        publish(make_failing_df(spark), out)
    assert read_published(spark, out).count() == 1
    publish(spark.range(2), out)
    assert read_published(spark, out).count() == 2


def test_batch_append_is_idempotent_and_atomic(spark, out):
    table = AppendTable(spark, out)
    table.append(spark.range(1), 0)
    table.append(spark.range(5), 0)
    with pytest.raises(Exception, match="cut short"):
        table.append(make_failing_df(spark), 1)
    assert (table.last_batch(), collect_sorted_rows(table.read())) == (0, [(0,)])
    table.append(spark.range(7, 8), 1)
    assert collect_sorted_rows(table.read()) == [(0,), (7,)]


def test_keyed_table_reads_are_consistent_across_snapshots(spark, out):
    table = KeyedTable(spark, out, keep_latest_by_key("key"), snapshot_every=2)
    expected_states = [{}]
    for batch_id, key in enumerate([1, 2, 1, 3, 2]):
        table.upsert(spark.sql(f"SELECT {key} AS key, {batch_id} AS value"), batch_id)
        expected_states.append(expected_states[-1] | {key: batch_id})
    assert sorted(path.name for path in Path(out, "snapshots").iterdir()) == [
        "batch=1",
        "batch=3",
    ]
    for before_batch in range(1, 6):
        assert (
            dict(collect_sorted_rows(table.read(before_batch)))
            == expected_states[before_batch]
        )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def write_scratch_file():
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)

    existing_file = write_scratch_file()
    with scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, [write_scratch_file]),
        ]
        assert all(map(Path.exists, scoped_files))
    assert (
        existing_file.exists()
        and write_scratch_file().exists()
        and not any(map(Path.exists, scoped_files))
    )
