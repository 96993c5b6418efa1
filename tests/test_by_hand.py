"""Tests that run jobs on small synthetic inputs and compare with hand-calculated results."""

import pytest

from tests.builders import build_archive_tables, entry, line, shipment, write_tables
from weekbook.jobs import JOBS


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a job on the given rows and returns the selected columns, sorted."""

    def run_job(job: str, columns: str, **tables: list) -> list[tuple]:
        result = JOBS[job](spark, write_tables(tmp_path / job, **tables)).select(
            *columns.split()
        )
        return [tuple(row) for row in result.orderBy(*result.columns).collect()]

    return run_job


def build_statement_archive(*weeks: dict) -> dict:
    """Build archive tables from one store's consecutive weekly statements (label-to-value dicts)."""
    file_names = (
        f"r_2025-08-{day:02}_to_2025-08-{day + 6:02}.xlsx" for day in range(4, 25, 7)
    )
    sheets = (
        [["Metric", "Value"], *([k, str(v)] for k, v in week.items())] for week in weeks
    )
    return build_archive_tables(
        [
            (name, {"Financial Summary": sheet})
            for name, sheet in zip(file_names, sheets)
        ]
    )


def test_period_sums_keep_precision_at_maximum_amounts(run):
    totals = ("999999999999.9999", "-999999999999.9998")
    lines = [line(f"#{n}", 1, 30, total=total) for n, total in enumerate(totals)]
    assert run("period_summary", "revenue", order_lines=lines) == [(0.0001,)]
    assert run(
        "pos_position",
        "ending_inventory",
        order_lines=[line("#1", "999999999999", 300), line("#2", 1, 4)],
        warehouse_charges=[shipment("#1", 1)] * 101,
        period_inputs=[entry(0, 0)],
    ) == [(-999_999_999_999 * 168 * 101 - 1,)]


def test_flags_orders_paid_outside_period_or_missing_dates(run):
    def build_paid_line(name: str, week: int, day: int) -> dict:
        return line(
            name,
            1,
            30,
            total=30,
            period_no=week,
            paid_at=f"2026-01-{day} 09:00:00 +0000",
        )

    assert run(
        "misfiled_orders",
        "order_name finding origin days_outside",
        order_lines=[
            *(build_paid_line(f"a{day}", 1, day) for day in (10, 12, 18, 19)),
            *(build_paid_line(f"b{day}", 2, day) for day in (20, 28)),
            *(build_paid_line(f"c{day}", 3, day) for day in (25, 27)),
            build_paid_line("d", 4, 15),
            line("e", 1, 30, total=30, paid_at="soon"),
        ],
        period_inputs=[
            entry(0, 0, billing_file="1.12.26 to 1.18.26.xlsx"),
            entry(0, 0, billing_file="1.25.26 to 1.19.26.xlsx", period_no=2),
        ],
        warehouse_charges=[
            shipment("c27", 1, period_no=3, order_date=day)
            for day in ("2026-01-26", "2026-01-30")
        ],
    ) == [
        ("a10", "paid_before", "name", -2),
        ("a19", "paid_after", "name", 1),
        ("b28", "paid_after", "name", 3),
        ("c25", "paid_before", "cells", -1),
        ("d", "undated_period", "none", None),
        ("e", "no_paid_day", "name", None),
    ]


def test_bill_revision_diff_accounts_for_duplicate_charges(run):
    def build_bill(*charges: tuple, **overrides) -> list[dict]:
        return [
            shipment("#1", cost, charge_id=charge_id, **overrides)
            for charge_id, cost in charges
        ]

    reallocated_charge = shipment("#1", 2, handling_fee="1", charge_id=6, revision=2)
    assert run(
        "bill_revision_changes",
        "charge_id change billed_before copies_before billed_after copies_after difference",
        warehouse_charges=build_bill(
            (1, 5), (1, 5), (2, 8), (2, 8), (3, 4), (4, 9), (6, 3)
        ),
        corrected_charges=[
            *build_bill((1, 99), revision=1),
            *build_bill((1, 5), (2, 7), (2, 7), (4, "9.00"), (5, 2), revision=2),
            reallocated_charge,
        ],
    ) == [
        (1, "reprinted", 5, 2, 5, 1, -5),
        (2, "repriced", 8, 2, 7, 2, -2),
        (3, "removed", 4, 1, None, 0, -4),
        (5, "added", None, 0, 2, 1, 2),
        (6, "repriced", 3, 1, 3, 1, 0),
    ]


def test_stock_metrics_fall_back_to_legacy_labels(run):
    legacy_statement = {
        "Boxes Sold": 3,
        "Bars Sold": 5,
        "Total POS Bars": 40,
        "POS stock outstanding": 35,
        "3PL: bars left": "1,200",
        "Starting Inventory": "25%",
    }
    incomplete_statement = {
        "Cases Sold": 9,
        "Cases Sold This Period": "",
        "Bars Sold (single)": 6,
        "Single Bars Sold": "tbd",
    }
    assert run(
        "report_stock_metrics",
        "report_id starting_inventory cases_sold boxes_sold singles_sold single_bars pos_issued "
        "pos_singles_sold pos_outstanding warehouse_bars",
        **build_statement_archive(legacy_statement, incomplete_statement),
    ) == [
        (1, None, None, 3, 5, 5, 40, None, 35, 1200),
        (2, None, 9, None, 6, None, None, 6, None, None),
    ]


@pytest.mark.parametrize(("last_stated", "closing"), [(0, 70), ("", 90), (65, 65)])
def test_recomputes_zero_ending_inventory(run, last_stated, closing):
    archive = build_statement_archive(
        {
            "Starting Inventory": 100,
            "Total Inventory Sold": 10.9,
            "Ending Inventory": 90,
        },
        {
            "Starting Inventory": 90,
            "Total Inventory Sold": 20.9,
            "Ending Inventory": last_stated,
        },
    )
    columns = "reports starting_inventory bars_sold ending_inventory"
    assert run("combined_inventory", columns, **archive) == [(2, 100, 30, closing)]


def test_stock_reconciliation_checks(run):
    statement = {
        "Starting Inventory": 200,
        "Case Bars Sold": 168,
        "Box Bars Sold": 7,
        "Single Bars Sold": 5,
        "Total Inventory Sold": 180,
        "Ending Inventory": 25,
        "Total POS Bars": 30,
        "Bars outstanding": 21,
        "Bars left at 3PL": -5,
    }
    assert run(
        "check_stock_rollups",
        "check_name expected actual diff ok",
        **build_statement_archive(statement),
    ) == [
        ("bars_breakdown", 180, 180, 0, True),
        ("inventory_balance", 20, 25, -5, False),
        ("negative_stock", 0, -5, 5, False),
        ("pos_balance", 25, 21, 4, False),
        ("warehouse_balance", -5, -5, 0, True),
    ]


def test_allocates_leftover_cents_by_largest_remainder(run):
    weighted_lines = [
        line(name, 1, 30, total=total) for name, total in zip("abcd", (10, 20, 40, -5))
    ]
    zero_revenue_lines = [line(name, 1, 30, period_no=2) for name in "cBa"]
    assert run(
        "allocate_period_costs",
        "period_no order_name weight allocated_cents",
        order_lines=weighted_lines + zero_revenue_lines,
        warehouse_charges=[{"storage_fee": "0.745"}],
        period_inputs=[entry(0, "0.25"), entry(0, "-0.05", period_no=2)],
    ) == [
        *((1, "a", 10, 14), (1, "b", 20, 29), (1, "c", 40, 57), (1, "d", 0, 0)),
        *((2, "B", 1, -2), (2, "a", 1, -2), (2, "c", 1, -1)),
    ]


def test_orders_stay_open_until_shipment_week(run):
    assert run(
        "open_order_backlog",
        "period_no open_orders open_revenue open_bars oldest_weeks",
        order_lines=[
            line("late", 1, 30, total=30),
            line("prompt", 1, 30, total=30),
            line("in person", 1, 4, total=4, order_source="quick_sale"),
            line("late", 2, 30, total=60, period_no=2),
            line("later", 3, 4, total=12, period_no=2),
        ],
        warehouse_charges=[
            shipment("prompt", 1),
            shipment("late", 1, period_no=4),
            shipment("later", 1, period_no=5),
        ],
    ) == [(1, 1, 60, 14, 0), (2, 2, 72, 17, 1), (4, 1, 12, 3, 2), (5, 0, 0, 0, None)]


def test_pos_stock_is_consumed_in_fifo_order(run):
    sendouts = [
        shipment(
            None, 1, description="sales team", total_quantity=boxes, period_no=week
        )
        for week, boxes in ((1, "2"), (2, "1"), (5, "1"))
    ]
    sales = [
        line("#1", bars, 4, period_no=week) for week, bars in ((1, 10), (3, 6), (6, -2))
    ]
    assert run(
        "pos_stock_ageing",
        "period_no sendout_bars remaining_bars cleared_period age_weeks",
        order_lines=sales,
        warehouse_charges=sendouts,
    ) == [(1, 14, 0, 3, 2), (2, 7, 5, None, 4), (5, 7, 7, None, 1)]


def test_outliers_exceed_six_mads_in_groups_of_at_least_ten(run):
    costs_by_quantity = {
        "1": [8, 9, 9, 10, 10, 11, 11, 12, 19.5, 19.51],
        "2": [5] * 8 + [500],
    }
    charges = [
        shipment("#1", cost, total_quantity=n)
        for n, costs in costs_by_quantity.items()
        for cost in costs
    ]
    columns = "shipment_cost peers median_cost deviation"
    outliers = run("shipment_cost_outliers", columns, warehouse_charges=charges)
    assert outliers == [(19.51, 10, 10.5, 1.5)]


def test_only_duplicate_order_header_lines_count_as_pasted(run):
    header, detail = line("#1", 2, 30, total=70, shipping=9, taxes=1), line("#1", 1, 4)
    lines = [
        header,
        detail,
        detail,
        header,
        header,
        header | {"period_no": 2},
        header | {"total": "71"},
    ]
    columns = "order_name first_line_id copies extra_revenue extra_bars"
    assert run("pasted_order_lines", columns, order_lines=lines) == [
        ("#1", 1, 3, 120, 28)
    ]


def test_reconciles_saved_totals_with_ledger(run):
    sale = {
        "total": "40",
        "tax": "1",
        "shipping": "9",
        "bar_cogs": "17.6",
        "total_bars_sold": "7",
    }
    sendout = {"total_bars_sold": "14", "exclude_from_bars_sold": "True"}
    saved_amounts = {
        "revenue": "60.01",
        "shipping_collected": "9",
        "cogs_total": "35.2",
    }
    assert run(
        "check_saved_summaries",
        "figure stated from_ledger ok",
        saved_ledger=[sale, sale, sendout],
        saved_summaries=[saved_amounts | {"bars_sold": "14"}, {"revenue": "1"}],
    ) == [
        ("bars_sold", 14, 14, True),
        ("cogs", 35.2, 35.2, True),
        ("revenue", 60.01, 60, True),
        ("shipping_collected", 9, 18, False),
        ("taxes_collected", None, 2, False),
    ]
