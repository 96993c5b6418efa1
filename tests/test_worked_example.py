"""Tests against hand-calculated results for two synthetic weeks and a known ledger's totals."""

from dataclasses import replace
from decimal import Decimal

import pytest

from tests.builders import entry, line, shipment, write_tables
from tests.comparison import assert_same_rows, run_reference_query
from weekbook import CURRENT_RULES
from weekbook.functions.amounts import cast_decimals_to_double
from weekbook.functions.packs import line_cogs
from weekbook.jobs import JOBS
from weekbook.operators.ledger import normalize_ledger_schema, master_ledger
from weekbook.operators.summary import SUMMARY_COLUMNS, summarize_billed_ledger
from weekbook.sources.layouts import WAREHOUSE_CHARGES
from weekbook.sources.tables import InputTables

LINES = [
    line("#1", 2, 25, total=60, shipping=9, taxes=1),
    line("#2", 1, 300, total=332, shipping=20),
    line("#2", 3, 4),
    line("#3", 1, 30, total=39, shipping=9),
    line("#4", 5, 4, total=18, order_source="quick_sale"),
    line("#5", 1, 20, total=20),
    line("#6", 1, 25, total=34, shipping=9, period_no=2),
    line("#7", 4, 4, total=16, order_source="quick_sale", period_no=2),
]
CHARGES = [
    shipment("#1", 7, handling_fee="2", packaging="1", label_fee="0.50"),
    shipment("#2", 20),
    shipment("#3", 8),
    shipment("#3", 5),
    shipment("#5", "tbd"),
    shipment("#99", 10),
    shipment(
        None,
        9,
        description="blogger",
        total_quantity="2",
        total_price="8",
        total_tax=".4",
    ),
    shipment(
        None, 12, description="GTM Campaign", total_quantity="4", total_price="100"
    ),
    shipment(None, 9, charge_type="shipment order", total_quantity="1"),
    {"charge_type": "Receiving", "receiving_fee": "33"},
    {"storage_fee": "7"},
    shipment("#6", 10, period_no=2),
    shipment("N/A", 7, description="sales_team", total_quantity="1", period_no=2),
]
ENTRIES = [entry(1000, 5), entry(782, 2, pos_bars="20", tot_pos_bars="28", period_no=2)]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a function that runs a job on the two-week dataset and collects its sorted rows."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("weeks"),
        order_lines=LINES,
        warehouse_charges=CHARGES,
        period_inputs=ENTRIES,
    )

    def run_job(job: str, **options) -> list:
        result = JOBS[job](spark, data_dir, **options)
        return result.orderBy(*result.columns[:3]).collect()

    return run_job


def assert_metrics(rows: list, **expected: list) -> None:
    for name, values in expected.items():
        assert [row[name] for row in rows] == pytest.approx(values, abs=5e-5), name


def test_period_summary(run):
    assert_metrics(
        run("period_summary"),
        revenue=[460, 41],
        shipping_collected=[47, 9],
        taxes_collected=[1.4, 0],
        cogs=[548.7403, 27.6887],
        shipment_cost=[84, 17],
        overhead_cost=[40, 0],
        fulfilment_cost=[129, 19],
        gross_profit=[-170.7403, 3.3113],
        gross_margin=[-0.336766, 0.066226],
        cases_sold=[1, 0],
        boxes_sold=[6, 1],
        singles_sold=[8, 4],
        bars_sold=[218, 11],
        ending_inventory=[782, 771],
    )


def test_first_week_statement_lines(run):
    expected = [
        ("Revenue", 460),
        ("+ Shipping collected", 47),
        ("Gross Revenue", 507),
        ("+ Taxes Collected", 1.4),
        ("- COGS", -548.7403),
        ("- Total 3PL Costs (shipping, receiving, payment processing fee)", -129),
        ("Gross Profit", -170.7403),
        ("Gross Margin", -0.336766),
        ("Starting Inventory (bars)", 1000),
        ("Cases Sold/Sent Out This Period", 1),
        ("Boxes Sold/Sent Out This Period", 6),
        ("Single Bars Sold/Sent Out This Period", 8),
        ("Case Bars Sold/Sent Out (case * 168 bars)", 168),
        ("+ Box Bars Sold/Sent Out (box * 7 bars)", 42),
        ("+ Single Bars Sold/Sent Out (single * 1 bar)", 8),
        ("Total Inventory Sold (bars)", 218),
        ("Starting Inventory (bars)", 1000),
        ("- Total Inventory Sold (bars)", -218),
        ("Ending Inventory (bars)", 782),
        ("Total POS Bars that were given to sales members", 28),
        ("Bars to be sold (POS)", 28),
        ("- Single Bars Sold/Sent Out", 8),
        ("Bars outstanding (POS)", 20),
        ("Ending Inventory (bars)", 782),
        ("- Bars given out to Sales Members", -28),
        ("Bars left at 3PL", 754),
    ]
    lines = run("period_statement")[:26]
    assert [(row.label, row.warning) for row in lines] == [
        (label, None) for label, _ in expected
    ]
    assert_metrics(
        lines, line_no=list(range(1, 27)), value=[value for _, value in expected]
    )


def test_closing_balances_carry_forward_to_next_week(run):
    closing = {
        "pos_issued": [28, 35],
        "pos_outstanding": [20, 23],
        "warehouse_bars": [754, 736],
    }
    assert_metrics(
        run("pos_position"), sendout_bars=[28, 7], pos_to_sell=[28, 27], **closing
    )
    assert_metrics(
        run("carry_forward_balances"), opening_inventory=[1000, 782], **closing
    )
    assert {row.status for row in run("check_opening_balances")} == {"ok"}


def test_join_fanout_double_counts_split_shipments_and_multi_line_orders(run):
    assert len(run("master_ledger")) == 12
    assert_metrics(
        run("fanout_overstatement"),
        extra_rows=[1, 0],
        extra_revenue=[30, 0],
        extra_bars=[7, 0],
        extra_shipment_cost=[20, 0],
    )


def test_legacy_rules(run):
    assert_metrics(
        run("rule_change_impact")[:1],
        legacy_revenue=[442],
        legacy_bars_sold=[68],
        legacy_shipment_cost=[84],
        legacy_gross_profit=[188.8333],
    )


def test_rules_are_configurable(run):
    rules = replace(
        CURRENT_RULES, batch_cost=Decimal(300), batch_bars=100, sendout_keywords=()
    )
    assert_metrics(
        run("period_summary", rules=rules), bars_sold=[246, 18], cogs=[738, 54]
    )


def test_consistent_periods_consolidate_without_warnings(run):
    lines = run("combined_report_from_statements")
    financial = [501, 56, 557, 1.4, -576.4290, -148, -167.4290, -0.300591]
    inventory = [1000, 1, 7, 12, 168, 49, 12, 229, 1000, -229, 771]
    assert_metrics(lines, value=[*financial, *inventory, 35, 12, 23, 771, -35, 736])
    assert not any(row.warned for row in lines)


def test_report_includes_only_requested_sections(run):
    lines = run("combined_report_from_statements", sections=["pos"])
    assert [(row.section, row.line_no) for row in lines] == [
        ("pos", n) for n in range(1, 7)
    ]
    with pytest.raises(ValueError, match="sections"):
        run("combined_report_from_statements", sections=["money"])


def test_totals_of_saved_ledger_with_legacy_schema(spark, tmp_path):
    header = (
        "order_source,box_or_bar,line_item_quantity,total_bars_sold,shipping,tax,total"
    )
    saved_rows = [
        dict(zip([*header.split(","), "total_shipping_cost"], row.split(",")))
        for row in (
            "web,box,147,1029,478.35,1.20,3392.82,442.70",
            "quick_sale,bar,47,47,0,6.46,136.93,",
            "draft_order,bar,23,23,0,0,35.00,",
            ",bar,1,1,,,,",
            "free_sample,box,39,273,,0,,186.25",
        )
    ]
    data_dir = write_tables(
        tmp_path,
        saved_ledger=saved_rows,
        warehouse_charges=[{"charge_type": "Receiving", "receiving_fee": "33"}],
        period_inputs=[entry(15802, 23.39)],
    )
    tables = InputTables(spark, data_dir)
    ledger = normalize_ledger_schema(tables.saved_ledger)
    ledger = ledger.withColumn("bar_cogs", line_cogs(ledger.total_bars_sold))
    summary = summarize_billed_ledger(ledger, tables.charges, tables.entries)
    assert_metrics(
        cast_decimals_to_double(summary).collect(),
        revenue=[3078.74],
        cogs=[3456.057069],
        fulfilment_cost=[685.34],
        gross_profit=[-584.307069],
        gross_margin=[-0.164265],
        boxes_sold=[186],
        singles_sold=[71],
        ending_inventory=[14429],
    )


def test_master_ledger_summary_matches_period_summary(spark, awkward_dir):
    tables = InputTables(spark, awkward_dir)
    ledger = master_ledger(tables.lines, tables.charges)
    summary = summarize_billed_ledger(ledger, tables.charges, tables.entries)
    expected = run_reference_query("period_summary", awkward_dir)
    assert_same_rows(summary.select(*SUMMARY_COLUMNS), expected)


def test_missing_required_columns_raise_and_optional_columns_default_to_null(
    spark, small_dir
):
    raw_df = InputTables(spark, small_dir).raw(WAREHOUSE_CHARGES)
    with pytest.raises(
        ValueError, match="warehouse_charges lacks required columns: packaging"
    ):
        WAREHOUSE_CHARGES.typed(raw_df.drop("packaging", "storage_fee"))
    typed_df = WAREHOUSE_CHARGES.typed(raw_df.drop("description", "storage_fee"))
    assert typed_df.select("description", "storage_fee").distinct().collect() == [
        (None, None)
    ]
