"""Tests that streaming jobs match the batch result regardless of arrival order or restarts."""

import os
import re
import time
from collections import Counter
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pytest
from pyarrow.parquet import read_metadata
from pyspark.sql import DataFrameWriter

from tests.builders import (
    append_rows,
    build_bill_file,
    entry,
    build_export_file,
    line,
    read_rows,
    shipment,
    write_tables,
)
from tests.comparison import assert_same_rows, run_reference_query
from tests.failures import stopped_at
from weekbook.jobs import JOBS
from weekbook.sinks.tables import StoredTable

LINES = "order_lines"
CHARGES = "warehouse_charges"
ENTRIES = "period_inputs"

# Job name -> (streaming tables, static tables, output table at which a failure is injected).
STREAMS = {
    "stream_master_ledger": ([LINES, CHARGES], [], "ledger"),
    "stream_period_summary": ([LINES, CHARGES, ENTRIES], [], "summary"),
    "stream_combined_totals": (
        ["report_files"],
        ["report_sheets", "report_rows"],
        "totals",
    ),
    "stream_daily_revenue": ([LINES], [], "totals"),
    "stream_stock_alerts": ([LINES], [ENTRIES], "alerts"),
    "stream_open_orders": ([LINES, CHARGES], [], "orders"),
    "stream_shipment_matches": ([LINES, CHARGES], [], "matches"),
    "stream_distinct_charges": ([CHARGES], [], "charges"),
}


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Return a function that appends input rows, runs a stream and collects the given columns."""
    data_dir = write_tables(tmp_path)

    def append_and_run(job: str, columns: str, **tables: list) -> list:
        for table, rows in tables.items():
            append_rows(data_dir, table, rows)
        return sorted(
            JOBS[job](spark, data_dir, output).select(*columns.split()).collect()
        )

    return append_and_run


@pytest.mark.parametrize("job", STREAMS)
def test_out_of_order_input_and_restart_match_batch(
    spark, awkward_dir, tmp_path, output, job
):
    streaming_tables, static_tables, result_table = STREAMS[job]
    for table in static_tables:
        append_rows(tmp_path, table, read_rows(awkward_dir, table))
    for table in streaming_tables:
        rows = read_rows(awkward_dir, table)
        Random(1).shuffle(rows)
        for part in range(3):
            append_rows(tmp_path, table, rows[part::3])

    with stopped_at(result_table, after_writes=1):
        JOBS[job](spark, str(tmp_path), output, files_per_batch=1)
    result = JOBS[job](spark, str(tmp_path), output, files_per_batch=1)
    assert_same_rows(result, run_reference_query(job, awkward_dir))


def test_unmatched_line_is_replaced_when_shipments_arrive(deliver):
    ledger_args = ("stream_master_ledger", "order_id total_shipping_cost")
    assert deliver(*ledger_args, order_lines=[line("#1", 1, 30)]) == [("#1", None)]
    shipments = [shipment("#1", 4), shipment("#1", 5)]
    assert deliver(*ledger_args, warehouse_charges=shipments) == [("#1", 4), ("#1", 5)]


def test_late_file_with_old_modification_time_is_processed(deliver, tmp_path):
    charges_args = ("stream_distinct_charges", "billed")
    assert deliver(*charges_args, warehouse_charges=[shipment("#1", 4)]) == [(4,)]
    append_rows(tmp_path, CHARGES, [shipment("#2", 5)])
    one_year_ago = time.time() - 365 * 24 * 3600
    os.utime(max(tmp_path.glob(f"{CHARGES}.parquet/*")), (one_year_ago, one_year_ago))
    assert deliver(*charges_args) == [(4,), (5,)]


def test_open_orders_are_inserted_updated_and_deleted(deliver):
    job_args = ("stream_open_orders", "order_name first_period bars")
    orders = [line("#1", 1, 30), line("#2", 1, 30), line("#3", 1, 30)]
    assert deliver(
        *job_args, order_lines=orders, warehouse_charges=[shipment("#3", 4)]
    ) == [
        ("#1", 1, 7),
        ("#2", 1, 7),
    ]
    new_lines = [line("#1", 2, 30, period_no=2), line("#3", 1, 30, period_no=2)]
    assert deliver(
        *job_args, order_lines=new_lines, warehouse_charges=[shipment("#2", 4)]
    ) == [("#1", 1, 14)]


@pytest.fixture(scope="module")
def weekly_dir(tmp_path_factory) -> str:
    """Write ten weekly files of 20 three-line orders; all but two per week ship a week later."""
    data_dir = tmp_path_factory.mktemp("weekly")
    for week in range(10):
        day = date(2026, 1, 5) + timedelta(weeks=week)
        paid = {"period_no": week, "paid_at": f"{day} 10:00:00 +0000"}
        first_lines = [line(f"#{week}-{n}", 1, 30, total=90, **paid) for n in range(20)]
        extra_lines = [
            line(f"#{week}-{n}", 1, 30, period_no=week) for n in range(20)
        ] * 2
        billed = {"period_no": week, "actual_shipment_date": str(day)}
        append_rows(data_dir, LINES, first_lines + extra_lines)
        append_rows(
            data_dir,
            CHARGES,
            [shipment(f"#{week - 1}-{n}", 4, **billed) for n in range(18)],
        )
        append_rows(data_dir, ENTRIES, [entry(1000, 5, period_no=week)])
        for file in data_dir.glob(f"*/part-{week}.parquet"):
            os.utime(file, (week + 1, week + 1))
    append_rows(data_dir, "corrected_charges", [])
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "table", "rows_written"),
    [
        ("stream_open_orders", "open_orders/orders", [20] + [20 + 18] * 9),
        ("stream_period_summary", "live_summary/arrivals", [20 + 18 + 1] * 10),
        ("stream_shipment_matches", "shipment_matches/matches", [0] + [18] * 9),
    ],
)
def test_micro_batch_writes_only_affected_rows(
    spark, weekly_dir, output, job, table, rows_written
):
    result = JOBS[job](spark, weekly_dir, output, files_per_batch=1)
    assert_same_rows(result, run_reference_query(job, weekly_dir))
    rows_by_version = Counter()
    for file in Path(output, table).rglob("*.parquet"):
        version = int(re.search(r"table_version=(\d+)", str(file))[1])
        rows_by_version[version] += read_metadata(file).num_rows
    assert [
        rows_by_version[version] for version in sorted(rows_by_version)
    ] == rows_written


def test_streaming_ledger_write_does_not_shuffle_by_period(
    spark, deliver, monkeypatch, capsys
):
    original_save = DataFrameWriter.save
    plans = {"arrivals": [], "ledger": []}

    def capture_plan_and_save(writer: DataFrameWriter, path: str) -> None:
        writer._df.explain()
        plans[Path(path).parent.name].append(capsys.readouterr().out)
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", capture_plan_and_save)
    job_args = ("stream_master_ledger", "order_id total_shipping_cost")
    old_conf = spark.conf.getAll
    deliver(*job_args, order_lines=[line("#1", 1, 30), line("#2", 1, 30)])
    assert deliver(*job_args, warehouse_charges=[shipment("#1", 4)]) == [
        ("#1", 4),
        ("#2", None),
    ]
    assert ["Exchange" in plan for plan in plans["arrivals"]] == [False, False]
    period_shuffle_pattern = r"hashpartitioning\(period_no#\d+, \d+\)"
    assert [re.search(period_shuffle_pattern, plan) for plan in plans["ledger"]] == [
        None,
        None,
    ]
    assert spark.conf.getAll == old_conf


def test_returned_items_clear_stock_alert(deliver):
    job_args = ("stream_stock_alerts", "remaining level")
    inputs = [entry(10, 0)]
    assert deliver(*job_args, period_inputs=inputs, order_lines=[line("#1", 5, 4)]) == [
        (5, "low")
    ]
    assert deliver(*job_args, order_lines=[line("#2", 5, 4)]) == [(0, "out")]
    assert deliver(*job_args, order_lines=[line("#3", -6, 4)]) == []


def test_only_newer_valid_file_replaces_loaded_file(spark, deliver, output):
    columns = "folder files rejected loaded_file_id stored_rows stored_amount"
    loader_args = ("stream_inbox_loader", columns)
    first_batch = [
        build_export_file([line("#1", 1, 30, total=30)] * 2, file_id=5),
        build_bill_file([shipment("#1", 4, storage_fee="1")], file_id=6),
        build_export_file([], file_id=7, folder="reports"),
    ]
    assert deliver(*loader_args, inbox_files=first_batch) == [
        ("billing", 1, 0, 6, 1, 5),
        ("orders", 1, 0, 5, 2, 60),
    ]
    second_batch = [
        build_export_file([line("#0", 1, 30, total=1)], file_id=2),
        build_export_file([], file_id=8, file_bytes=b""),
        build_bill_file([], file_id=9),
    ]
    with stopped_at("charges"):
        deliver(*loader_args, inbox_files=second_batch)
    assert deliver(*loader_args) == [
        ("billing", 2, 0, 9, 0, 0),
        ("orders", 3, 1, 5, 2, 60),
    ]
    quarantine = StoredTable(spark, f"{output}/loaded/quarantine").read()
    assert quarantine.select("file_id", "reason").collect() == [(8, "unreadable")]
