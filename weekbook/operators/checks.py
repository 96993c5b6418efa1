"""Reconciliation checks. Failures are returned as rows and never abort a run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekbook.functions.amounts import (
    HIGH_PRECISION_TOTAL_TYPE,
    or_zero,
    safe_divide,
    total,
    truncate_amount,
    within_tolerance,
)
from weekbook.functions.cells import number, text
from weekbook.operators.ledger import row_revenue
from weekbook.operators.skew import skew_aware_join
from weekbook.operators.statement import first_summary_value, recount_mismatch_warning
from weekbook.operators.stock import store_period_window
from weekbook.operators.summary import (
    UNITS_RECOUNTED_COLUMNS,
    UNITS_SOLD_COLUMNS,
    ledger_totals,
)
from weekbook.rules import BARS_PER_PACK, MONEY_TOLERANCE, PERIOD_KEYS

# Balances that owners carry forward manually: (entered opening column, expected closing column).
CARRY_FORWARD_BALANCES = {
    "inventory": ("starting_inventory", "ending_inventory"),
    "pos_held": ("pos_bars", "pos_outstanding"),
    "pos_issued": ("tot_pos_bars", "pos_issued"),
}


def check_units_vs_ledger(saved_summaries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reconcile the saved summary's bar counts against the ledger, per period and pack."""
    reported = saved_summaries.groupBy(*PERIOD_KEYS).agg(
        *(first_summary_value(name).alias(name) for name in UNITS_SOLD_COLUMNS.values())
    )
    recounted = ledger_totals(ledger).select(
        *PERIOD_KEYS, *UNITS_RECOUNTED_COLUMNS.values()
    )
    pack_structs = [
        F.struct(
            F.lit(pack).alias("pack"),
            (or_zero(truncate_amount(UNITS_SOLD_COLUMNS[pack])) * size).alias(
                "summary_bars"
            ),
            (or_zero(truncate_amount(UNITS_RECOUNTED_COLUMNS[pack])) * size).alias(
                "ledger_bars"
            ),
        )
        for pack, size in BARS_PER_PACK.items()
    ]
    warning = recount_mismatch_warning(F.col("summary_bars"), F.col("ledger_bars"))
    return (
        reported.join(recounted, PERIOD_KEYS, "left")
        .select(*PERIOD_KEYS, F.inline(F.array(*pack_structs)))
        .withColumns({"ok": warning.isNull(), "note": warning})
    )


def check_saved_summaries(saved_summaries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reconcile saved totals against ledger totals for each period that still has a ledger."""
    metrics = ("revenue", "shipping_collected", "taxes_collected", "cogs", "bars_sold")
    reported = (
        saved_summaries.withColumnRenamed("cogs_total", "cogs")
        .groupBy(*PERIOD_KEYS)
        .agg(*(first_summary_value(name).alias(f"stated_{name}") for name in metrics))
    )
    metric_structs = [
        F.struct(
            F.lit(name).alias("figure"),
            F.col(f"stated_{name}").cast(HIGH_PRECISION_TOTAL_TYPE).alias("stated"),
            F.col(name).cast(HIGH_PRECISION_TOTAL_TYPE).alias("from_ledger"),
        )
        for name in metrics
    ]
    return (
        reported.join(ledger_totals(ledger), PERIOD_KEYS)
        .select(*PERIOD_KEYS, F.inline(F.array(*metric_structs)))
        .withColumn("ok", within_tolerance(F.col("stated") - F.col("from_ledger")))
    )


def check_report_identities(report_metrics: DataFrame) -> DataFrame:
    """Check that each report's gross revenue and gross profit match their components.

    Reports state costs with either sign, so absolute values are used.
    """
    gross_revenue = F.col("gross_revenue")
    revenue_diff = F.col("revenue") + F.col("shipping_collected") - gross_revenue
    profit_diff = (
        gross_revenue - F.abs("cogs") - F.abs("fulfilment_cost") - F.col("gross_profit")
    )
    return report_metrics.where("has_money").select(
        "report_id",
        "store_id",
        F.round(revenue_diff, 4).alias("revenue_gap"),
        within_tolerance(revenue_diff).alias("revenue_ok"),
        F.round(profit_diff, 4).alias("profit_gap"),
        within_tolerance(profit_diff).alias("profit_ok"),
        safe_divide("gross_profit", gross_revenue).alias("gross_margin"),
    )


def check_report_vs_ledger(
    report_metrics: DataFrame, combined_ledger: DataFrame
) -> DataFrame:
    """Reconcile each report's stated revenue and COGS against its own ledger sheet."""
    ledger_sums = combined_ledger.groupBy("report_id").agg(
        F.count("*").alias("rows"),
        total(row_revenue()).alias("summed_revenue"),
        total("bar_cogs", HIGH_PRECISION_TOTAL_TYPE).alias("summed_cogs"),
    )
    revenue = or_zero("summed_revenue")
    cogs = or_zero("summed_cogs")
    return (
        report_metrics.where("has_money")
        .join(ledger_sums, "report_id", "left")
        .select(
            "report_id",
            "store_id",
            or_zero("rows").alias("ledger_rows"),
            F.col("revenue").alias("stated_revenue"),
            revenue.alias("ledger_revenue"),
            within_tolerance(F.col("revenue") - revenue).alias("revenue_ok"),
            F.abs("cogs").alias("stated_cogs"),
            cogs.alias("ledger_cogs"),
            within_tolerance(F.abs("cogs") - cogs).alias("cogs_ok"),
        )
    )


def check_opening_balances(stock_position: DataFrame) -> DataFrame:
    """Reconcile manually entered opening balances against the previous period's closing ones."""
    closing_balances = F.struct(
        "period_no", *(name for _, name in CARRY_FORWARD_BALANCES.values())
    )
    balance_structs = [
        F.struct(
            F.lit(balance).alias("balance"),
            F.col("previous.period_no").alias("previous_period"),
            F.col(opening_column).alias("typed"),
            F.col(f"previous.{closing_column}").alias("expected"),
        )
        for balance, (opening_column, closing_column) in CARRY_FORWARD_BALANCES.items()
    ]
    diff = F.col("typed") - F.col("expected")
    status = F.when(diff == 0, "ok").when(diff > 0, "higher").when(diff < 0, "lower")
    return (
        stock_position.withColumn(
            "previous", F.lag(closing_balances).over(store_period_window())
        )
        .where(F.col("previous").isNotNull())
        .select(*PERIOD_KEYS, F.inline(F.array(*balance_structs)))
        .withColumns({"diff": diff, "status": status.otherwise("unknown")})
    )


def check_order_totals(exported_orders: DataFrame) -> DataFrame:
    """Return the orders whose subtotal or total doesn't match their lines, or can't be checked."""
    subtotal = F.col("subtotal")
    subtotal_diff = subtotal - (F.col("goods") - F.col("discount"))
    total_diff = F.col("total") - (subtotal + F.col("shipping") + F.col("tax"))
    is_mismatch = F.greatest(F.abs(subtotal_diff), F.abs(total_diff)) > MONEY_TOLERANCE
    return exported_orders.where(
        ~(within_tolerance(subtotal_diff) & within_tolerance(total_diff))
    ).select(
        *PERIOD_KEYS,
        "order_name",
        "line_count",
        "goods",
        subtotal_diff.alias("subtotal_gap"),
        total_diff.alias("total_gap"),
        F.when(is_mismatch, "mismatch").otherwise("incomplete").alias("problem"),
    )


def pasted_order_lines(ledger: DataFrame) -> DataFrame:
    """Return order header lines duplicated within an export, with the extra revenue and bars.

    Only lines with a total are compared, since an order's other lines can legitimately be equal.
    """
    dedupe_keys = ledger.drop("line_id").columns
    extra_copies = F.col("copies") - 1
    return (
        ledger.dropna(subset=["order_id", "total"])
        .groupBy(*dedupe_keys)
        .agg(F.min("line_id").alias("first_line_id"), F.count("*").alias("copies"))
        .where(extra_copies > 0)
        .select(
            *PERIOD_KEYS,
            F.col("order_id").alias("order_name"),
            "first_line_id",
            "copies",
            (or_zero(row_revenue()) * extra_copies).alias("extra_revenue"),
            (F.col("total_bars_sold") * extra_copies).alias("extra_bars"),
        )
    )


def misfiled_orders(exported_orders: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the exported orders that were paid outside their period or can't be checked.

    ``finding`` is ``paid_before`` or ``paid_after``, with the offset in ``days_outside``, or else
    why the order can't be checked: ``undated_period`` or ``no_paid_day``. Reversed period dates are
    accepted, and ``origin`` says whether they come from the bill's file name or from its cells.
    """
    start = F.least("period_start", "period_end")
    end = F.greatest("period_start", "period_end")
    paid_date = F.col("paid_day")
    finding = (
        F.when(start.isNull(), "undated_period")
        .when(paid_date.isNull(), "no_paid_day")
        .when(paid_date < start, "paid_before")
        .when(paid_date > end, "paid_after")
    )
    return (
        skew_aware_join(exported_orders, periods, PERIOD_KEYS, "left")
        .select(
            *PERIOD_KEYS,
            "order_name",
            finding.alias("finding"),
            F.coalesce("origin", F.lit("none")).alias("origin"),
            paid_date,
            F.datediff(
                paid_date, F.when(paid_date < start, start).otherwise(end)
            ).alias("days_outside"),
            "revenue",
        )
        .where(F.col("finding").isNotNull())
    )


def profile_numeric_cells(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the missing, numeric and unparseable cells of a raw table, per store and column.

    Cells are pre-aggregated by their text, so each distinct value is parsed only once.
    """
    cell, count = F.col("cell"), F.col("count")
    is_missing = text(cell).isNull()
    is_numeric = number(cell).isNotNull()
    is_invalid = ~is_missing & ~is_numeric

    def count_cells(condition: Column) -> Column:
        return total(F.when(condition, count), "bigint")

    return (
        raw_df.unpivot("store_id", list(columns), "column_name", "cell")
        .groupBy("store_id", "column_name", "cell")
        .count()
        .groupBy("store_id", "column_name")
        .agg(
            count_cells(is_missing).alias("missing_cells"),
            count_cells(is_numeric).alias("number_cells"),
            count_cells(is_invalid).alias("bad_cells"),
            F.min_by(cell, F.when(is_invalid, F.struct(-count, cell))).alias(
                "commonest_bad"
            ),
        )
    )
