"""Tests for root-cause analysis of failed stock checks and matching of reworded labels."""

from collections import Counter
from datetime import date, timedelta

import pytest

from tests.builders import build_archive_tables, write_tables
from tests.comparison import run_reference_query
from weekbook.plans.checks import explain_stock_breaks
from weekbook.plans.learning import match_reworded_labels


def report(week: int | None, metrics: dict) -> tuple[str, dict]:
    start = date(2025, 1, 6) + timedelta(weeks=week or 0)
    name = "undated" if week is None else f"{start}_to_{start + timedelta(days=6)}"
    rows = [
        ["Metric", "Value"],
        *([label, str(value)] for label, value in metrics.items()),
    ]
    return f"{name}.xlsx", {"Financial Summary": rows}


def build_inventory_report(
    week: int | None, opening: int, closing: int
) -> tuple[str, dict]:
    """Build a weekly report with 70 bars sold and the given opening and closing inventory."""
    metrics = {
        "Starting Inventory": opening,
        "Box Bars Sold": 70,
        "Single Bars Sold": 0,
    }
    metrics |= {
        "Total Inventory Sold": 70,
        "Ending Inventory": closing,
        "Bars left at 3PL": closing,
    }
    return report(week, metrics)


def test_traces_each_injected_discrepancy_to_its_report(spark, tmp_path):
    reports = [
        build_inventory_report(0, 1000, 930),
        build_inventory_report(1, 1430, 1360),
        build_inventory_report(1, 1430, 1360),
        build_inventory_report(3, 1300, 1230),
        build_inventory_report(4, 1230, 1150),
        build_inventory_report(5, 1150, 1080),
        build_inventory_report(None, 2000, 1930),
    ]
    causes_df = explain_stock_breaks(
        spark, write_tables(tmp_path, **build_archive_tables(reports))
    )
    assert sorted(
        causes_df.select("check_name", "report_id", "cause", "bars").collect()
    ) == [
        ("inventory_balance", 2, "restock", -500),
        ("inventory_balance", 3, "copied_report", -70),
        ("inventory_balance", 4, "lost_report", 60),
        ("inventory_balance", 5, "hand_edit", 10),
        ("inventory_balance", 7, "undated_report", -920),
    ]


def test_classifies_errors_within_a_report(spark, tmp_path):
    def build_weekly_report(
        week: int, opening: int, sold: int, closing: int
    ) -> tuple[str, dict]:
        pack_sales = {"Case Bars Sold": 0, "Box Bars Sold": 70, "Single Bars Sold": 0}
        stock = {"Starting Inventory": opening, "Ending Inventory": closing}
        return report(week, pack_sales | stock | {"Total Inventory Sold": sold})

    reports = [
        build_weekly_report(0, 1000, 73, 927),
        build_weekly_report(1, 927, -70, 857),
        build_weekly_report(2, 900, 70, 787),
    ]
    causes_df = explain_stock_breaks(
        spark, write_tables(tmp_path, **build_archive_tables(reports))
    )
    assert sorted(
        causes_df.select("check_name", "report_id", "cause", "bars").collect()
    ) == [
        ("bars_breakdown", 1, "truncation", -3),
        ("bars_breakdown", 2, "negated_total", 140),
        ("inventory_balance", 2, "negated_total", 140),
        ("warehouse_balance", 3, "missing_figure", 787),
    ]


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_causes_sum_to_failed_check_difference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    explained_diffs = Counter()
    for row in explain_stock_breaks(spark, data_dir).collect():
        explained_diffs[row.store_id, row.check_name] += row.bars
    checks = run_reference_query("check_stock_rollups", data_dir).to_pylist()
    failed_diffs = {
        (row["store_id"], row["check_name"]): row["diff"]
        for row in checks
        if not row["ok"]
    }
    assert failed_diffs and dict(explained_diffs) == failed_diffs


def test_maps_reworded_labels_to_canonical_metrics(spark, tmp_path):
    label_to_metric = {
        "net revenue": "revenue",
        "gross proffit": "gross_profit",
        "tax collected": "taxes_collected",
        "cost of goods": "cogs",
        "opening inventory (bars)": "starting_inventory",
        "inventory, ending": "ending_inventory",
        "pos bars given to the sales team": "pos_issued",
        "office coffee": None,
    }
    metrics = dict.fromkeys(
        [*label_to_metric, "Gross Revenue", "'- Single Bars Sold/Sent Out"], 1
    )
    reports = [report(0, metrics | {"=== Money ===": "", "Cases Sold": 2})]
    data_dir = write_tables(tmp_path, **build_archive_tables(reports))
    keyword_misses_df = match_reworded_labels(spark, data_dir).select(
        "metric_key", "figure"
    )
    assert dict(keyword_misses_df.collect()) == label_to_metric
    matches_df = match_reworded_labels(spark, data_dir, all_rewordings=True)
    actual = {
        row.metric_key: (row.figure, row.missed_by_keywords)
        for row in matches_df.collect()
    }
    expected = {label: (metric, True) for label, metric in label_to_metric.items()}
    assert actual == expected | {"cases sold": ("cases_sold", False)}
