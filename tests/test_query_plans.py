"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.builders import line, shipment, write_tables
from weekbook.jobs import JOBS
from weekbook.operators.consolidation import combined_statement, aggregate_store_totals
from weekbook.operators.ledger import master_ledger
from weekbook.operators.summary import period_totals
from weekbook.plans.consolidation import extract_report_metrics
from weekbook.sources.tables import InputTables


@pytest.fixture
def plan(configure, capsys):
    """Return a function that gets a DataFrame's physical plan with auto-broadcast disabled."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_period_totals_scans_each_table_once_without_joins(spark, small_dir, plan):
    tables = InputTables(spark, small_dir)
    text = plan(period_totals(tables.lines, tables.charges))
    assert (text.count("FileScan"), text.count("Exchange"), text.count("Join")) == (
        2,
        2,
        0,
    )
    assert "SortAggregate" not in text
    assert not re.search(r"ReadSchema.*(notes|paid_at|order_code)", text)


def test_shipment_filter_is_pushed_down(spark, small_dir, plan):
    text = plan(JOBS["sample_ledger"](spark, small_dir))
    assert "EqualTo(charge_type,Shipment Order)" in text
    assert "Exchange" not in text


def test_order_shipment_join_adds_no_extra_shuffle(spark, small_dir, plan):
    text = plan(JOBS["order_fulfilment"](spark, small_dir))
    assert text.count("Exchange") == 3
    assert "SortAggregate" not in text


@pytest.mark.parametrize("job", ["scan_order_exports", "scan_billing_workbooks"])
def test_file_scan_decodes_once_and_repartitions_before_and_after(
    spark, small_dir, plan, job
):
    text = plan(JOBS[job](spark, small_dir))
    assert (text.count("MapInArrow"), text.count("Exchange"), text.count("Join")) == (
        1,
        2,
        0,
    )
    assert re.search(r"MapInArrow.*\n.*Exchange hashpartitioning\(file_id", text)
    assert re.search(
        r"Exchange hashpartitioning\(file_id\S+ sheet_no\S+ rows_before", text
    )
    assert "EqualTo(folder," in text


def test_master_ledger_needs_no_preliminary_scan(spark, small_dir, plan):
    tables = InputTables(spark, small_dir)
    text = plan(master_ledger(tables.lines, tables.charges))
    assert (text.count("FileScan"), text.count("Exchange"), text.count("Join")) == (
        3,
        4,
        1,
    )


def test_skewed_order_is_split_across_partitions_by_default(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        order_lines=[line("#1", 1, 30)] * 600,
        warehouse_charges=[shipment("#1", cost) for cost in range(3000)],
    )
    tables = InputTables(spark, data_dir)
    ledger = master_ledger(tables.lines, tables.charges)
    partition_counts = (
        ledger.groupBy(F.spark_partition_id()).agg(F.count(F.struct("*"))).collect()
    )
    sizes = [size for _, size in partition_counts]
    assert sum(sizes) == 600 * 3000 and max(sizes) < sum(sizes) / 2


def test_disabling_ledger_repartitioning_saves_a_shuffle(spark, small_dir, plan):
    tables = InputTables(spark, small_dir)
    text = plan(master_ledger(tables.lines, tables.charges, deal="none"))
    assert (text.count("FileScan"), text.count("Exchange"), text.count("Join")) == (
        3,
        3,
        1,
    )


def test_repartitioning_only_large_chunks_still_splits_skewed_order(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        order_lines=[line("#1", 1, 30)] * 600 + [line("#2", 1, 30), line("#3", 1, 30)],
        warehouse_charges=[shipment("#1", cost) for cost in range(3000)]
        + [shipment("#2", 4)],
    )
    tables = InputTables(spark, data_dir)
    ledger = master_ledger(tables.lines, tables.charges, deal="long")
    partition_counts = (
        ledger.groupBy(F.spark_partition_id()).agg(F.count(F.struct("*"))).collect()
    )
    sizes = [size for _, size in partition_counts]
    assert sum(sizes) == 600 * 3000 + 2 and max(sizes) < sum(sizes) / 2


def test_both_rule_sets_share_scans_and_shuffles(spark, small_dir, plan):
    text = plan(JOBS["rule_change_impact"](spark, small_dir))
    assert (text.count("FileScan"), text.count("Exchange")) == (3, 3)


def test_consolidation_reads_financial_and_inventory_metrics_in_one_scan(
    spark, small_dir, plan
):
    metrics = extract_report_metrics(InputTables(spark, small_dir).archive)
    assert (
        plan(combined_statement(aggregate_store_totals(metrics))).count("FileScan") == 1
    )


@pytest.mark.parametrize("job", ["worst_orders", "select_report_sheets"])
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, plan, job):
    assert re.search(r"WindowGroupLimit .*Partial", plan(JOBS[job](spark, small_dir)))


@pytest.mark.parametrize(
    "job",
    [
        "ledger_without_fanout",
        "carry_forward_balances",
        "open_order_backlog",
        "buyer_cohort_revenue",
        "report_periods",
        "report_metric_map",
        "smoothed_sales_trend",
        "portfolio_rollup",
    ],
)
def test_plan_has_no_python_udf_forced_broadcast_or_single_partition(
    spark, small_dir, plan, job
):
    text = plan(JOBS[job](spark, small_dir))
    assert not re.search("Python|Arrow|Broadcast|Cartesian|SinglePartition", text)
