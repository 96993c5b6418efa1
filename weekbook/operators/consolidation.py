"""Consolidate each store's reports into summed flows, opening and closing balances, and checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekbook.functions.amounts import (
    HIGH_PRECISION_TOTAL_TYPE,
    or_zero,
    safe_divide,
    signed_deduction,
    totals,
    truncate_amount,
)
from weekbook.operators.metrics import FINANCIAL_METRICS
from weekbook.operators.statement import (
    FINANCIAL_LINES,
    PACK_BAR_COLUMNS,
    Line,
    unpivot_statement_sections,
    compute_statement_metrics,
)
from weekbook.operators.summary import UNITS_SOLD_COLUMNS

WEEKS_PER_QUARTER = 13

UNIT_FLOW_COLUMNS = [
    *UNITS_SOLD_COLUMNS.values(),
    *PACK_BAR_COLUMNS.values(),
    "bars_sold",
]
PROFIT_METRICS = ["gross_revenue", "cogs", "fulfilment_cost", "gross_profit"]

# Line definitions of the consolidated statement, by section.
COMBINED_STATEMENT = {
    "financial": FINANCIAL_LINES,
    "inventory": (
        Line("starting_inventory", "Starting Inventory (bars)"),
        Line("cases_sold", "Cases Sold (units)"),
        Line("boxes_sold", "Boxes Sold (units)"),
        Line("singles_sold", "Single Bars Sold (units)"),
        Line("case_bars", "Bars from Cases (168 each)"),
        Line("box_bars", "+ Bars from Boxes (7 each)"),
        Line("single_bars", "+ Bars from Singles (1 each)"),
        Line("bars_sold", "Total Inventory Sold (bars)", warning="bars_breakdown"),
        Line("starting_inventory", "Starting Inventory (bars)"),
        Line("bars_sold", "- Total Inventory Sold (bars)", deduction=True),
        Line(
            "ending_inventory", "Ending Inventory (bars)", warning="inventory_balance"
        ),
    ),
    "pos": (
        Line("pos_issued", "POS Bars Sent to Sales Team"),
        Line("pos_singles_sold", "Single Bars Sold by Sales Team"),
        Line("pos_outstanding", "POS Bars Remaining", warning="pos_balance"),
        Line("ending_inventory", "Ending Inventory (bars)", column="latest_inventory"),
        Line("pos_issued", "- POS Bars Sent to Sales Team", deduction=True),
        Line("warehouse_bars", "Bars Remaining at 3PL", warning="warehouse_notes"),
    ),
}
SECTIONS = tuple(COMBINED_STATEMENT)


def statements_to_report_metrics(summary: DataFrame) -> DataFrame:
    """Convert computed statements to the schema of extracted report metrics, one per period."""
    return compute_statement_metrics(summary).withColumns(
        {
            "report_id": F.col("period_no").cast("bigint"),
            "report_order": F.col("period_no"),
            "has_money": F.lit(True),
            "has_stock": F.lit(True),
            "cogs": signed_deduction("cogs"),
            "fulfilment_cost": signed_deduction("fulfilment_cost"),
            "pos_singles_sold": F.col("singles_sold"),
        }
    )


def aggregate_store_totals(report_metrics: DataFrame) -> DataFrame:
    """Aggregate report metrics to one row per store for its consolidated report.

    First and latest values use ``min_by``/``max_by`` on ``report_order``, so a store's reports are
    never sorted or collected in one task. Inventory balances skip reports where they are null; the
    sales team's (POS) balances do not.
    """
    sort_key = F.col("report_order")

    def sort_key_if_not_null(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), sort_key)

    def latest_value(value: Column | str) -> Column:
        return F.max_by(value, F.when(F.col("has_stock"), sort_key))

    opening = F.min_by(
        truncate_amount("starting_inventory"),
        sort_key_if_not_null("starting_inventory"),
    )
    closing = F.max_by(
        truncate_amount("ending_inventory"), sort_key_if_not_null("ending_inventory")
    )
    store_totals = report_metrics.groupBy("store_id").agg(
        F.count("*").alias("reports_seen"),
        F.count_if("has_money").alias("money_reports"),
        F.count_if("has_stock").alias("stock_reports"),
        *totals(*FINANCIAL_METRICS, data_type=HIGH_PRECISION_TOTAL_TYPE),
        *(
            or_zero(F.sum(truncate_amount(name))).alias(name)
            for name in (*UNIT_FLOW_COLUMNS, "pos_singles_sold")
        ),
        or_zero(opening).alias("starting_inventory"),
        closing.alias("ending_inventory"),
        latest_value("report_id").alias("latest_report_id"),
        or_zero(latest_value(truncate_amount("ending_inventory"))).alias(
            "latest_inventory"
        ),
        *(
            or_zero(latest_value(truncate_amount(name))).alias(name)
            for name in ("pos_issued", "pos_outstanding", "warehouse_bars")
        ),
    )
    # An ending inventory of 0 is treated as missing and derived from starting inventory and sales.
    reported_closing = F.nullif("ending_inventory", F.lit(0))
    return store_totals.withColumns(
        {
            "gross_margin": safe_divide("gross_profit", "gross_revenue"),
            "ending_inventory": F.coalesce(
                reported_closing, _expected_ending_inventory()
            ),
        }
    )


def has_section_data(section: str) -> Column:
    """Return whether a store's totals have data for the given section."""
    if section == "financial":
        return F.greatest(*map(F.abs, FINANCIAL_METRICS)) > 0
    return F.col("stock_reports") > 0


def rollup_financials(store_totals: DataFrame) -> DataFrame:
    """Return the financial section as one row per store, with the margin computed from totals."""
    return store_totals.where(has_section_data("financial")).select(
        "store_id",
        F.col("money_reports").alias("reports"),
        *FINANCIAL_METRICS,
        "gross_margin",
    )


def rollup_inventory(store_totals: DataFrame) -> DataFrame:
    """Return the inventory section as one row per store."""
    return store_totals.where(has_section_data("inventory")).select(
        "store_id",
        F.col("stock_reports").alias("reports"),
        "starting_inventory",
        *UNIT_FLOW_COLUMNS,
        "ending_inventory",
    )


def latest_pos_snapshot(store_totals: DataFrame) -> DataFrame:
    """Return the sales team (POS) section as one row per store."""
    return store_totals.where(has_section_data("pos")).select(
        "store_id",
        "latest_report_id",
        "pos_issued",
        "pos_singles_sold",
        "pos_outstanding",
        F.col("latest_inventory").alias("ending_inventory"),
        "warehouse_bars",
    )


def check_stock_rollups(store_totals: DataFrame) -> DataFrame:
    """Run five reconciliation checks on each store's consolidated inventory metrics."""
    checks = [
        F.struct(
            F.lit(name).alias("check_name"),
            expected.alias("expected"),
            actual.alias("actual"),
            (expected - actual).alias("diff"),
            warning.isNull().alias("ok"),
            warning.alias("note"),
        )
        for name, (expected, actual, warning) in _inventory_checks().items()
    ]
    return store_totals.where(has_section_data("inventory")).select(
        "store_id", F.inline(F.array(*checks))
    )


def combined_statement(
    store_totals: DataFrame, sections: Sequence[str] = SECTIONS
) -> DataFrame:
    """Build ``sections`` of each store's consolidated statement, with failed checks as warnings."""
    if not sections or not set(sections) <= set(SECTIONS):
        raise ValueError(f"sections must be one or more of {', '.join(SECTIONS)}")
    warnings = {name: warning for name, (_, _, warning) in _inventory_checks().items()}
    warehouse_warnings = F.concat_ws(
        " | ", warnings["warehouse_balance"], warnings["negative_stock"]
    )
    visible_sections = F.array(
        *(F.when(has_section_data(section), section) for section in sections)
    )
    lines = unpivot_statement_sections(
        store_totals.withColumns(
            {
                **warnings,
                "warehouse_notes": F.nullif(warehouse_warnings, F.lit("")),
                "shown": visible_sections,
            }
        ),
        ["store_id", "shown"],
        {name: lines for name, lines in COMBINED_STATEMENT.items() if name in sections},
    )
    return lines.where(F.array_contains("shown", F.col("section"))).drop("shown")


def lifetime_financials(report_metrics: DataFrame, summary: DataFrame) -> DataFrame:
    """Aggregate profit metrics per store across its archived reports and loaded periods."""

    def select_profit_metrics(df: DataFrame, archived: bool) -> DataFrame:
        amounts = (
            F.col(name).cast(HIGH_PRECISION_TOTAL_TYPE) for name in PROFIT_METRICS
        )
        return df.select("store_id", F.lit(archived).alias("archived"), *amounts)

    reports = report_metrics.where("has_money").withColumns(
        {"cogs": F.abs("cogs"), "fulfilment_cost": F.abs("fulfilment_cost")}
    )
    periods = summary.where(F.col("gross_profit").isNotNull())
    return (
        select_profit_metrics(reports, archived=True)
        .unionByName(select_profit_metrics(periods, archived=False))
        .groupBy("store_id")
        .agg(
            F.count_if("archived").alias("reports"),
            F.count_if(~F.col("archived")).alias("periods"),
            *totals(*PROFIT_METRICS, data_type=HIGH_PRECISION_TOTAL_TYPE),
        )
        .withColumn("gross_margin", safe_divide("gross_profit", "gross_revenue"))
    )


def portfolio_rollup(summary: DataFrame) -> DataFrame:
    """Aggregate periods with a non-null gross profit into a cube over store and quarter."""
    quarter = F.floor((F.col("period_no") - 1) / WEEKS_PER_QUARTER).cast("int") + 1
    grains = F.lit(["store_quarter", "store", "quarter", "all"])
    return (
        summary.where(F.col("gross_profit").isNotNull())
        .withColumn("quarter_no", quarter)
        .cube("store_id", "quarter_no")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            F.count("*").alias("periods"),
            *totals(*PROFIT_METRICS, "bars_sold", data_type=HIGH_PRECISION_TOTAL_TYPE),
        )
        .select(
            "grain",
            "store_id",
            "quarter_no",
            "periods",
            *PROFIT_METRICS,
            safe_divide("gross_profit", "gross_revenue").alias("gross_margin"),
            "bars_sold",
        )
    )


def _expected_ending_inventory() -> Column:
    return F.col("starting_inventory") - F.col("bars_sold")


def _inventory_checks() -> dict[str, tuple[Column, Column, Column]]:
    """Map each check name to its expected value, actual value and warning (null if it passes)."""

    def build_balance_check(
        description: str, expected: Column, actual_column: str
    ) -> tuple[Column, Column, Column]:
        actual = F.col(actual_column)
        warning = F.format_string(
            f"{description} come to %d bars, but the reports say %d", expected, actual
        )
        return expected, actual, F.when(expected != actual, warning)

    issued_bars = F.col("pos_issued")
    warehouse_bars = F.col("warehouse_bars")
    pack_bars = F.col("case_bars") + F.col("box_bars") + F.col("single_bars")
    negative_stock_warning = F.format_string(
        "Warehouse stock is negative: %d bars", warehouse_bars
    )
    return {
        "bars_breakdown": build_balance_check(
            "Cases, boxes and singles", pack_bars, "bars_sold"
        ),
        "inventory_balance": build_balance_check(
            "Opening bars less sales", _expected_ending_inventory(), "ending_inventory"
        ),
        "pos_balance": build_balance_check(
            "Issued bars less singles sold",
            issued_bars - F.col("pos_singles_sold"),
            "pos_outstanding",
        ),
        "warehouse_balance": build_balance_check(
            "Closing bars less issued bars",
            F.col("latest_inventory") - issued_bars,
            "warehouse_bars",
        ),
        "negative_stock": (
            F.lit(0).cast("bigint"),
            warehouse_bars,
            F.when(warehouse_bars < 0, negative_stock_warning),
        ),
    }
