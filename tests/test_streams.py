"""Streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

import os
import threading
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import chain
from tests.support import (
    LARGE_SCALE_CONF,
    assert_tables_equal,
    run_reference_sql,
    collect_sorted_rows,
    settings,
)
from tillcast.catalog import JOBS
from tillcast.columns import LABEL
from tillcast.errors import MissingInputError
from tillcast.models.linear import LeastSquares
from tillcast.operators import skew
from tillcast.operators.skew import HOT_ROWS_SETTING
from tillcast.sources.batch_tables import AppendTable
from tillcast.sources.storage import write_table
from tillcast.streaming.joins import join_state_table
from tillcast.streaming.runner import TriggerConfig

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
NUM_PARTS = 3


def write_stream_file(table, source_dir, index):
    """Write a stream source file, setting its mtime so that files are read in index order."""
    Path(source_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(table, f"{source_dir}/{index}.parquet")
    os.utime(f"{source_dir}/{index}.parquet", (1e9 + index, 1e9 + index))


def write_stream_part(table, source_dir, part):
    part_size = -(-table.num_rows // NUM_PARTS)
    write_stream_file(table.slice(part * part_size, part_size), source_dir, part)


def run_with_restarts(monkeypatch, write_part, run_job):
    """Process the first part and stop, crash after one write of the second, then run to completion."""
    write_part(0)
    run_job()
    for part in range(1, NUM_PARTS):
        write_part(part)
    original_append = AppendTable.append

    def append_then_crash(*args):
        original_append(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(AppendTable, "append", append_then_crash)
        run_job()
    return run_job()


@pytest.mark.parametrize(
    "name, streamed, in_arrival_order",
    [
        ("stream_latest_sales", ["dept_sales"], False),
        ("stream_weekly_totals", ["dept_sales"], False),
        ("stream_series_features", ["dept_sales"], False),
        ("stream_spike_alerts", ["dept_sales"], True),
        ("stream_covariate_match", ["dept_sales", "store_covariates"], True),
    ],
)
def test_stream_matches_reference_sql_after_restarts(
    spark, awkward_dir, tmp_path, out, monkeypatch, name, streamed, in_arrival_order
):
    def write_part(part):
        for table_name in streamed:
            table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
            table = table.sort_by("received_at") if in_arrival_order else table
            write_stream_part(table, tmp_path / f"{table_name}.parquet", part)

    def run_job():
        return JOBS[name](spark, str(tmp_path), out, ONE_FILE_PER_BATCH)

    with settings(spark, {HOT_ROWS_SETTING: "40"}):
        assert_tables_equal(
            run_with_restarts(monkeypatch, write_part, run_job),
            run_reference_sql(awkward_dir, name),
        )


def test_fill_values_persist_across_restarts(spark, tmp_path, out):
    join_key = {"store_id": 1, "week_date": chain.FIRST_FRIDAY}
    readings = [
        join_key | {"reading_id": n, "store_id": n, "cpi": 10.0 * n} for n in (1, 2)
    ]
    chain.write_tables(tmp_path, {"store_covariates": readings, "stores": []})
    for index, stores in enumerate([(1, 3), (2, 2, 2, 3)]):
        sales = [
            join_key | {"sale_id": 10 * index + n, "store_id": s}
            for n, s in enumerate(stores)
        ]
        write_stream_file(
            chain.as_table("dept_sales", sales), tmp_path / "dept_sales.parquet", index
        )
        enriched = JOBS["stream_enriched_sales"](spark, str(tmp_path), out)
    assert collect_sorted_rows(enriched.select("store_id", "cpi")) == [
        (1, 10),
        *[(2, 20)] * 3,
        *[(3, 10)] * 2,
    ]


@pytest.mark.parametrize("sold", [datetime(2021, 3, 1), datetime(1970, 1, 1)])
def test_stream_join_matches_within_672_hours_and_evicts_expired_state(
    spark, tmp_path, out, sold
):
    join_key = {"store_id": 1, "week_date": chain.FIRST_FRIDAY}
    limit = timedelta(hours=672)
    epsilon = timedelta(microseconds=1)
    offsets = [-limit - epsilon, -limit, limit, limit + epsilon, 5 * limit]
    readings = [
        join_key | {"reading_id": n, "received_at": sold + offset}
        for n, offset in enumerate(offsets)
    ]
    sales = [
        join_key | {"sale_id": n, "received_at": sold + 3 * n * limit} for n in range(2)
    ]
    input_dir = chain.write_tables(
        tmp_path, {"dept_sales": sales, "store_covariates": readings}
    )

    pairs = JOBS["stream_covariate_match"](spark, input_dir, out)
    assert collect_sorted_rows(pairs.select("sale_id", "reading_id")) == [
        (0, 1),
        (0, 2),
    ]
    join_state = join_state_table(spark, out)
    assert collect_sorted_rows(
        join_state.combine(join_state.read()).filter("is_sale").select("sale_id")
    ) == [(1,)]


def test_stream_join_splits_key_that_becomes_skewed_in_later_batch(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(skew, "slice_counts", Mock(wraps=skew.slice_counts))

    def write_batch(table_name, id_col, index, weeks):
        base_row = {"store_id": 1, "received_at": datetime(2021, 1, 1)}
        rows = [
            base_row | {id_col: 1000 * index + n, "week_date": day}
            for n, day in enumerate(weeks)
        ]
        write_stream_file(
            chain.as_table(table_name, rows), tmp_path / f"{table_name}.parquet", index
        )

    for index in (0, 1):
        write_batch(
            "dept_sales",
            "sale_id",
            index,
            [chain.friday_of_week(index)] * (10 + 280 * index),
        )
        write_batch(
            "store_covariates", "reading_id", index, [chain.friday_of_week(1 - index)]
        )
        with settings(spark, LARGE_SCALE_CONF):
            pairs = JOBS["stream_covariate_match"](spark, str(tmp_path), out)
        assert skew.slice_counts.called == bool(index)
    assert pairs.count() == pairs.distinct().count() == 300
    assert collect_sorted_rows(skew.slice_counts.call_args.args[0]) == [
        (1, chain.friday_of_week(1), 290)
    ]


def write_newest_first(awkward_dir, tmp_path, *table_names):
    for name in table_names:
        table = pq.read_table(f"{awkward_dir}/{name}.parquet")
        table = table.sort_by([("received_at", "descending")])
        for part in range(NUM_PARTS):
            write_stream_part(table, tmp_path / f"{name}.parquet", part)
    return str(tmp_path)


def test_stream_join_logs_out_of_order_input_without_losing_matches(
    spark, awkward_dir, tmp_path, out, caplog
):
    input_dir = write_newest_first(
        awkward_dir, tmp_path, "dept_sales", "store_covariates"
    )
    pairs = JOBS["stream_covariate_match"](spark, input_dir, out, ONE_FILE_PER_BATCH)
    assert_tables_equal(pairs, run_reference_sql(awkward_dir, "stream_covariate_match"))
    assert "rows are out of order" in caplog.text


def test_spike_alerts_quarantine_out_of_order_rows_and_clean_up_scratch_files(
    spark, awkward_dir, tmp_path, out, caplog, monkeypatch
):
    input_dir = write_newest_first(awkward_dir, tmp_path, "dept_sales")
    scratch_dir = tmp_path / "scratch"
    monkeypatch.setattr(
        "tillcast.sources.storage.shared_folder", lambda _: scratch_dir.as_uri()
    )
    with settings(spark, {HOT_ROWS_SETTING: "40"}):
        alerts = JOBS["stream_spike_alerts"](spark, input_dir, out, ONE_FILE_PER_BATCH)
    assert list(scratch_dir.iterdir()) == []
    quarantined = AppendTable(spark, f"{out}/out_of_order").read()
    reported_ids = {row.sale_id for df in (alerts, quarantined) for row in df.collect()}
    expected_ids = run_reference_sql(awkward_dir, "stream_spike_alerts")[
        "sale_id"
    ].to_pylist()
    first_file_ids = pq.read_table(f"{input_dir}/dept_sales.parquet/0.parquet")[
        "sale_id"
    ].to_pylist()
    assert (
        set(expected_ids) - set(first_file_ids) <= reported_ids
        and "not judged" in caplog.text
    )


def test_streams_validate_and_normalize_input_like_batch_jobs(
    spark, awkward_dir, tmp_path
):
    sales = pq.read_table(f"{awkward_dir}/dept_sales.parquet")
    aliased_sales = sales.set_column(
        5, "IsHoliday", sales["is_holiday"].cast("int32")
    ).rename_columns({"store_id": "Store", "dept_id": "Dept", "week_date": "Date"})
    input_dir = chain.write_tables(
        tmp_path / "respelled", {"dept_sales": aliased_sales}
    )
    for name in ("stream_weekly_totals", "stream_latest_sales"):
        assert_tables_equal(
            JOBS[name](spark, input_dir), run_reference_sql(awkward_dir, name)
        )
    for name, column in (
        ("stream_weekly_totals", LABEL),
        ("stream_spike_alerts", "received_at"),
    ):
        input_dir = chain.write_tables(
            tmp_path / column, {"dept_sales": sales.drop_columns(column)}
        )
        with pytest.raises(MissingInputError, match=column):
            JOBS[name](spark, input_dir)


def test_enriched_sales_stream_recovers_from_crash(
    spark, awkward_dir, tmp_path, out, monkeypatch
):
    tables = chain.make_edge_case_tables()
    sales = chain.as_table("dept_sales", tables.pop("dept_sales"))
    input_dir = chain.write_tables(tmp_path, tables)
    write_table(
        spark.createDataFrame(run_reference_sql(awkward_dir, "covariate_medians")),
        f"{out}/fill_values",
    )
    enriched = run_with_restarts(
        monkeypatch,
        lambda part: write_stream_part(sales, tmp_path / "dept_sales.parquet", part),
        lambda: JOBS["stream_enriched_sales"](
            spark, input_dir, out, ONE_FILE_PER_BATCH
        ),
    )
    assert_tables_equal(
        enriched, run_reference_sql(awkward_dir, "stream_enriched_sales")
    )


def test_stream_without_input_files_returns_empty_table(
    spark, tmp_path, out, awkward_dir
):
    (tmp_path / "dept_sales.parquet").mkdir()
    assert JOBS["stream_weekly_totals"](spark, str(tmp_path), out).count() == 0
    write_stream_file(
        pq.read_table(f"{awkward_dir}/dept_sales.parquet"),
        tmp_path / "dept_sales.parquet",
        0,
    )
    totals = JOBS["stream_weekly_totals"](spark, str(tmp_path), out)
    assert_tables_equal(totals, run_reference_sql(awkward_dir, "stream_weekly_totals"))


@pytest.fixture(scope="module")
def sets(spark, awkward_dir):
    df = spark.createDataFrame(run_reference_sql(awkward_dir, "time_split"))
    return df.filter("subset = 'train'"), df.filter("subset = 'test'")


class BlockingEstimator(LeastSquares):
    """An estimator whose fit blocks until the `gate` event is set."""

    gate = threading.Event()

    def _fit(self, dataset):
        assert self.gate.wait(timeout=120)
        return super()._fit(dataset)
