"""Format each period's metrics as a statement of ordered, labelled lines with warnings."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekbook.functions.amounts import (
    HIGH_PRECISION_TOTAL_TYPE,
    or_zero,
    safe_divide,
    signed_deduction,
    total,
    totals,
    truncate_amount,
)
from weekbook.functions.labels import (
    escape_formula,
    format_metric_value,
    infer_value_kind,
)
from weekbook.operators.stock import pos_position
from weekbook.operators.summary import UNITS_RECOUNTED_COLUMNS, UNITS_SOLD_COLUMNS
from weekbook.rules import BARS_PER_PACK, PERIOD_KEYS


@dataclass(frozen=True)
class Line:
    """Definition of a single statement line.

    Attributes:
        metric: Stable metric identifier, independent of the label text.
        label: Display text for the line.
        deduction: Whether to show the value as a negative amount.
        warning: Name of the column holding the line's warning, if any.
        column: Name of the column holding the value. Defaults to the metric name.
    """

    metric: str
    label: str
    deduction: bool = False
    warning: str | None = None
    column: str | None = None


# Keep these labels stable: owners are used to them, and archived reports are searched by label.
FINANCIAL_LINES = (
    Line("revenue", "Revenue"),
    Line("shipping_collected", "+ Shipping collected"),
    Line("gross_revenue", "Gross Revenue"),
    Line("taxes_collected", "+ Taxes Collected"),
    Line("cogs", "- COGS", deduction=True),
    Line(
        "fulfilment_cost",
        "- Total 3PL Costs (shipping, receiving, payment processing fee)",
        deduction=True,
    ),
    Line("gross_profit", "Gross Profit"),
    Line("gross_margin", "Gross Margin"),
)
PERIOD_STATEMENT = {
    "financial": FINANCIAL_LINES,
    "inventory": (
        Line("starting_inventory", "Starting Inventory (bars)"),
        Line("cases_sold", "Cases Sold/Sent Out This Period"),
        Line("boxes_sold", "Boxes Sold/Sent Out This Period"),
        Line("singles_sold", "Single Bars Sold/Sent Out This Period"),
        Line(
            "case_bars",
            "Case Bars Sold/Sent Out (case * 168 bars)",
            warning="case_note",
        ),
        Line("box_bars", "+ Box Bars Sold/Sent Out (box * 7 bars)", warning="box_note"),
        Line(
            "single_bars",
            "+ Single Bars Sold/Sent Out (single * 1 bar)",
            warning="bar_note",
        ),
        Line("bars_sold", "Total Inventory Sold (bars)"),
        Line("starting_inventory", "Starting Inventory (bars)"),
        Line("bars_sold", "- Total Inventory Sold (bars)", deduction=True),
        Line("ending_inventory", "Ending Inventory (bars)"),
    ),
    "pos": (
        Line("pos_issued", "Total POS Bars that were given to sales members"),
        Line("pos_to_sell", "Bars to be sold (POS)"),
        Line("singles_sold", "- Single Bars Sold/Sent Out"),
        Line("pos_outstanding", "Bars outstanding (POS)"),
        Line("ending_inventory", "Ending Inventory (bars)"),
        Line("pos_issued", "- Bars given out to Sales Members", deduction=True),
        Line("warehouse_bars", "Bars left at 3PL", warning="stock_note"),
    ),
}

PACK_BAR_COLUMNS = {"case": "case_bars", "box": "box_bars", "bar": "single_bars"}


def recount_mismatch_warning(reported_bars: Column, recounted_bars: Column) -> Column:
    """Return a warning if a pack's bar count differs between summary and ledger, else null."""
    message = F.concat(
        F.lit("Mismatch: master-derived bars="), recounted_bars.cast("string")
    )
    return F.when(reported_bars != recounted_bars, message)


def compute_statement_metrics(summary_df: DataFrame) -> DataFrame:
    """Compute all statement metrics and warnings, one row per period with the required inputs.

    Unlike in the summary, gross margin is defined whenever revenue plus shipping is non-zero.
    """
    negative_stock_message = F.concat(
        F.lit("Negative at 3PL: "), F.col("warehouse_bars").cast("string")
    )
    metric_exprs = {
        "gross_margin": safe_divide("gross_profit", "gross_revenue"),
        "bars_sold": truncate_amount("bars_sold"),
        "stock_note": F.when(F.col("negative_stock"), negative_stock_message),
    }
    for pack, pack_size in BARS_PER_PACK.items():
        units = truncate_amount(UNITS_SOLD_COLUMNS[pack])
        metric_exprs[UNITS_SOLD_COLUMNS[pack]] = units
        metric_exprs[PACK_BAR_COLUMNS[pack]] = units * pack_size
        metric_exprs[f"{pack}_note"] = recount_mismatch_warning(
            units * pack_size,
            truncate_amount(UNITS_RECOUNTED_COLUMNS[pack]) * pack_size,
        )
    reportable_df = summary_df.dropna(subset=["starting_inventory", "fulfilment_cost"])
    return pos_position(reportable_df).withColumns(metric_exprs)


def unpivot_statement_sections(
    metrics_df: DataFrame, keys: Sequence[str], sections: Mapping[str, Sequence[Line]]
) -> DataFrame:
    """Unpivot each row of metrics into one row per line of the given sections.

    ``line_no`` is the position in the statement, ``section_line_no`` the position in the section.
    """
    numbered_lines = [
        (section, section_line_no, line)
        for section, lines in sections.items()
        for section_line_no, line in enumerate(lines, 1)
    ]
    section_names, section_line_nos, lines = zip(*numbered_lines)

    def build_line_value(line: Line) -> Column:
        column_name = line.column or line.metric
        return (
            signed_deduction(column_name) if line.deduction else F.col(column_name)
        ).cast("double")

    def lookup_by_index(values: Sequence) -> Column:
        return F.get(F.lit(list(values)), "index")

    warnings = [
        F.when(F.col("index") == index, F.col(line.warning))
        for index, line in enumerate(lines)
        if line.warning
    ]
    return metrics_df.select(
        "*",
        F.posexplode(F.array(*map(build_line_value, lines))).alias("index", "value"),
    ).select(
        *keys,
        (F.col("index") + 1).alias("line_no"),
        lookup_by_index(section_names).alias("section"),
        lookup_by_index(section_line_nos).alias("section_line_no"),
        lookup_by_index([line.metric for line in lines]).alias("metric"),
        lookup_by_index([line.label for line in lines]).alias("label"),
        "value",
        F.coalesce(*warnings, F.lit(None).cast("string")).alias("warning"),
    )


def period_statement(
    summary_df: DataFrame, keys: Sequence[str] = PERIOD_KEYS
) -> DataFrame:
    """Build the 26 financial, inventory and POS lines for each period with the required inputs."""
    return unpivot_statement_sections(
        compute_statement_metrics(summary_df), keys, PERIOD_STATEMENT
    )


def statement_text(statement_df: DataFrame) -> DataFrame:
    """Format values for display and escape labels to prevent spreadsheet formula evaluation."""
    return statement_df.withColumn("kind", infer_value_kind(F.col("label"))).select(
        *PERIOD_KEYS,
        "line_no",
        escape_formula(F.col("label")).alias("label"),
        "kind",
        format_metric_value(F.col("value"), F.col("kind")).alias("shown"),
    )


def first_summary_value(column_name: str) -> Column:
    """Return an aggregate that takes the column's value from a period's first saved summary row."""
    return F.min_by(column_name, "summary_id")


def restate_financials(
    saved_summaries_df: DataFrame, saved_ledger_df: DataFrame
) -> DataFrame:
    """Rebuild statement metrics for past periods from their saved files, recomputing profit.

    Income is summed over all of a period's summary rows; costs and counts come from the first row.
    A null COGS falls back to the ledger total.
    """
    count_columns = [
        "starting_inventory",
        *UNITS_SOLD_COLUMNS.values(),
        "bars_sold",
        "ending_inventory",
    ]
    reported_df = saved_summaries_df.groupBy(*PERIOD_KEYS).agg(
        *totals("revenue", "shipping_collected", "taxes_collected"),
        first_summary_value("cogs_total").alias("stated_cogs"),
        or_zero(first_summary_value("shipping_costs_total")).alias("fulfilment_cost"),
        *(
            or_zero(truncate_amount(first_summary_value(name))).alias(name)
            for name in count_columns
        ),
    )
    ledger_cogs_df = saved_ledger_df.groupBy(*PERIOD_KEYS).agg(
        total("bar_cogs", HIGH_PRECISION_TOTAL_TYPE).alias("ledger_cogs")
    )
    gross_revenue = F.col("revenue") + F.col("shipping_collected")
    cogs = or_zero(F.coalesce("stated_cogs", "ledger_cogs"))
    profit = gross_revenue - cogs - F.col("fulfilment_cost")
    return reported_df.join(ledger_cogs_df, PERIOD_KEYS, "left").select(
        *PERIOD_KEYS,
        "revenue",
        "shipping_collected",
        gross_revenue.alias("gross_revenue"),
        "taxes_collected",
        cogs.alias("cogs"),
        "fulfilment_cost",
        profit.alias("gross_profit"),
        safe_divide(profit, gross_revenue).alias("gross_margin"),
        *count_columns,
    )
