"""Tests for the weekly report, backfill and upserts: reruns, failures and out-of-order batches."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    append_rows,
    build_bill_file,
    entry,
    build_export_file,
    line,
    shipment,
    write_tables,
)
from tests.comparison import assert_same_rows, run_reference_query
from tests.failures import stopped_at
from tests.test_worked_example import CHARGES, LINES
from weekbook.functions.amounts import cast_decimals_to_double
from weekbook.operators.orders import ORDER_BOOK_COLUMNS, aggregate_exported_orders
from weekbook.plans import periods, upserts
from weekbook.plans.publishing import (
    PublishedReports,
    backfill_period_reports,
    period_report,
)
from weekbook.rules import ORDER_KEYS, PERIOD_KEYS
from weekbook.sinks.tables import StoredTable
from weekbook.sources.tables import InputTables


def test_period_report_publishes_complete_periods_and_returns_skip_reasons(
    spark, tmp_path, output
):
    dated_charges = [
        shipment(
            "#1", 1, order_date="2026-01-07", actual_shipment_date="2026-01-09 10:00"
        )
    ]
    files = [
        build_export_file([line("#0", 1, 30, total=999)]),
        build_export_file(LINES[:6]),
        build_bill_file(CHARGES[:11], file_name="Bill 11.17.25 to 11.23.25.xlsx"),
        *(build_export_file([], store_id=store) for store in (2, 3, 4, 5, 6)),
        build_bill_file([], store_id=2),
        *(build_bill_file(dated_charges, store_id=store) for store in (3, 4, 6)),
        build_export_file([], store_id=4, file_bytes=None),
    ]
    entries = [
        entry(1000, 5),
        *(entry(10, 1, store_id=store) for store in (2, 3, 4, 5)),
    ]
    entries.append(entry(10, "tbd", store_id=6))
    data_dir = write_tables(tmp_path, inbox_files=files, period_inputs=entries)

    report_name = "Period_Report_2025-11-17_to_2025-11-23"
    profit = pytest.approx(-170.7403)
    assert sorted(
        period_report(spark, data_dir, output).drop("period_no").collect()
    ) == [
        (1, "ok", report_name, 9, 507, profit, 782, 754),
        (2, "ok", "Period_Report", 0, 0, -1, 10, 10),
        (3, "ok", "Period_Report_2026-01-07_to_2026-01-09", 0, 0, -1, 10, 10),
        (4, "no_orders", *[None] * 6),
        (5, "no_bill", *[None] * 6),
        (6, "no_inputs", *[None] * 6),
    ]
    published = PublishedReports(spark, f"{output}/reports")
    assert published.ledger.read().select("report_name").distinct().collect() == [
        (report_name,)
    ]
    assert published.statement.read().count() == 3 * 26


def test_rerun_overwrites_only_reprocessed_periods(spark, tmp_path, output):
    def run_period_report(folder: str, lines_per_store: dict[int, int]) -> None:
        files = [
            file
            for store, num_lines in lines_per_store.items()
            for file in (
                build_export_file(LINES[:num_lines], store_id=store),
                build_bill_file([], store_id=store),
            )
        ]
        entries = [entry(10, 1, store_id=store) for store in lines_per_store]
        data_dir = write_tables(
            tmp_path / folder, inbox_files=files, period_inputs=entries
        )
        period_report(spark, data_dir, output)

    run_period_report("first", {1: 3, 2: 3, 3: 3})
    run_period_report("second", {1: 1, 2: 0})
    published = PublishedReports(spark, f"{output}/reports")
    assert dict(published.ledger.read().groupBy("store_id").count().collect()) == {
        1: 1,
        3: 3,
    }
    assert published.statement.read().count() == 3 * 26


def test_interrupted_backfill_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, output
):
    with stopped_at("statement", after_writes=1):
        backfill_period_reports(spark, awkward_dir, output, weeks_per_run=4)
    published = PublishedReports(spark, f"{output}/backfill")
    completed_periods = {row.period_no for row in published.periods.read().collect()}
    assert completed_periods == {1, 12, 13, 14}
    assert published.ledger.read().where("period_no > 14").count() > 0

    resumed_df = backfill_period_reports(spark, awkward_dir, output)
    assert_same_rows(
        resumed_df, run_reference_query("backfill_period_reports", awkward_dir)
    )
    assert len(list(Path(output).glob("backfill/ledger/*/period_no=13"))) == 1

    files_before_rerun = set(Path(output).rglob("*"))
    rerun_df = backfill_period_reports(
        spark, awkward_dir, output, first_week=13, last_week=15
    )
    assert_same_rows(rerun_df, resumed_df.where("period_no BETWEEN 13 AND 15"))
    assert set(Path(output).rglob("*")) == files_before_rerun


def test_upsert_entries_is_idempotent_and_order_independent(spark, awkward_dir, output):
    entries_df = InputTables(spark, awkward_dir).entries
    target_table = StoredTable(spark, output, PERIOD_KEYS)
    for first_id, last_id in ((31, 99), (1, 20), (10, 40), (1, 20)):
        upserts.upsert_entries(
            target_table, entries_df.where(F.col("entry_id").between(first_id, last_id))
        )
    assert_same_rows(
        target_table.read(), run_reference_query("merge_period_inputs", awkward_dir)
    )


def test_upsert_orders_is_idempotent_and_order_independent(spark, awkward_dir, output):
    lines_df = InputTables(spark, awkward_dir).lines
    order_book = StoredTable(spark, output, ORDER_KEYS)
    for weeks in ([17, 27], [12, 22], [13, 14, 15], [12, 22]):
        upserts.upsert_orders(
            order_book,
            aggregate_exported_orders(lines_df.where(F.col("period_no").isin(weeks))),
        )
    merged_df = cast_decimals_to_double(order_book.read().select(*ORDER_BOOK_COLUMNS))
    assert_same_rows(merged_df, run_reference_query("merge_order_book", awkward_dir))


def test_late_export_only_updates_first_period_and_in_range_export_is_noop(
    spark, tmp_path, output
):
    order_lines = [
        line("#1", week, 10, total=10 * week, period_no=week) for week in (1, 2, 3, 4)
    ]
    lines_df = InputTables(spark, write_tables(tmp_path, order_lines=order_lines)).lines
    order_book = StoredTable(spark, output, ORDER_KEYS)

    def upsert_week(week: int) -> list:
        upserts.upsert_orders(
            order_book,
            aggregate_exported_orders(lines_df.where(F.col("period_no") == week)),
        )
        return (
            order_book.last_written()
            .select("first_period", "last_period", "total")
            .collect()
        )

    assert upsert_week(3) == [(3, 3, 30)]
    assert upsert_week(1) == [(1, 3, 30)]
    assert upsert_week(2) == []
    assert upsert_week(4) == [(1, 4, 40)]
    assert order_book.read().select(
        "first_period", "last_period", "quantity"
    ).collect() == [(1, 4, 4)]


def test_corrections_are_atomic_idempotent_and_ignore_stale_revisions(
    spark, tmp_path, output
):
    data_dir = write_tables(
        tmp_path,
        order_lines=[line("#1", 1, 10, total=100, period_no=week) for week in (1, 2)],
        warehouse_charges=[shipment("#1", 30, period_no=week) for week in (1, 2)],
        period_inputs=[entry(0, 0, period_no=week) for week in (1, 2)],
        corrected_charges=[shipment("#1", 20, revision=2)],
    )
    summary_table = StoredTable(spark, f"{output}/restated_summary", PERIOD_KEYS)

    def read_summaries() -> list:
        columns = ("period_no", "revision", "gross_profit", "previous_gross_profit")
        return sorted(summary_table.read().select(*columns).collect())

    with stopped_at("restated_summary", after_writes=1):
        upserts.restate_corrected_periods(spark, data_dir, output)
    assert read_summaries() == [(1, None, 70, 70), (2, None, 70, 70)]

    upserts.restate_corrected_periods(spark, data_dir, output)
    append_rows(data_dir, "corrected_charges", [shipment("#1", 5, revision=3)])
    upserts.restate_corrected_periods(spark, data_dir, output)
    tables = InputTables(spark, data_dir)
    stale_corrections_df = tables.corrections.where("revision = 2")
    upserts.apply_corrections(
        summary_table, tables.lines, stale_corrections_df, tables.entries
    )
    assert read_summaries() == [(1, 3, 95, 70), (2, None, 70, 70)]


def test_skipped_periods_and_lines_are_written_to_reject_tables(
    spark, tmp_path, output
):
    data_dir = write_tables(
        tmp_path,
        order_lines=[line("#1", 1, 30), line("N/A", 1, 30, period_no=2)],
        period_inputs=[entry(10, 1)],
        saved_ledger=[{"period_no": 1}, {"period_no": 2}],
        saved_summaries=[{"period_no": 1}],
    )
    periods.period_summary(spark, data_dir, output)
    periods.statement_from_saved(spark, data_dir, output)
    upserts.merge_order_book(spark, data_dir, output)
    for table_name in (
        "periods_lacking_inputs",
        "periods_lacking_summary",
        "unnamed_lines",
    ):
        assert StoredTable(spark, f"{output}/{table_name}").read().select(
            *PERIOD_KEYS
        ).collect() == [(1, 2)]
