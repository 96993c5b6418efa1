"""Trace a store's failed stock reconciliations to the reports that cause them.

The error in a consolidated balance is a telescoping sum of each report's internal arithmetic error
and each gap between one report's closing balance and the next one's opening balance. Each term is
classified by likely cause, and the terms of a check sum exactly to its difference.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekbook.functions.amounts import or_zero, truncate_amount
from weekbook.operators.archive import with_order_blocks
from weekbook.operators.consolidation import check_stock_rollups, aggregate_store_totals
from weekbook.operators.metrics import INVENTORY_METRICS
from weekbook.operators.skew import add_preceding_max, skew_aware_join
from weekbook.operators.statement import PACK_BAR_COLUMNS
from weekbook.rules import BARS_PER_PACK
from weekbook.session import checkpoint

_CHECK_KEYS = ["store_id", "check_name"]


def explain_stock_breaks(metrics_df: DataFrame) -> DataFrame:
    """Return one row per failed check, report and likely ``cause``, with the ``bars`` it explains.

    The causes are:

    - ``restock``, ``lost_report``, ``copied_report``, ``overlapping_report``, ``undated_report``;
    - ``earlier_history``: the series starts after the sales team's first sale;
    - ``negated_total``: the labels lost their apostrophes, so the deduction was read as the total;
    - ``truncation`` of fractional quantities, and ``oversold`` stock;
    - ``missing_figure``: a blank metric; the report is null if blank cells prevent tracing it;
    - ``hand_edit``: the fallback when no other cause applies.
    """
    metrics_df = checkpoint(
        metrics_df.where("has_stock").withColumns(
            {name: truncate_amount(name) for name in INVENTORY_METRICS}
        )
    )
    store_totals_df = checkpoint(aggregate_store_totals(metrics_df))
    failed_checks_df = (
        check_stock_rollups(store_totals_df)
        .where(~F.col("ok"))
        .join(store_totals_df.select("store_id", "latest_report_id"), "store_id")
        .select(*_CHECK_KEYS, "diff", "latest_report_id")
    )
    attributed_df = checkpoint(
        skew_aware_join(_discrepancy_terms(metrics_df), failed_checks_df, _CHECK_KEYS)
        .where(~F.col("if_latest") | (F.col("report_id") == F.col("latest_report_id")))
        .select(
            *_CHECK_KEYS, "diff", "report_id", "previous_report_id", "cause", "bars"
        )
    )
    residual_df = failed_checks_df.join(
        attributed_df.groupBy(*_CHECK_KEYS).agg(F.sum("bars").alias("bars")),
        _CHECK_KEYS,
        "left",
    ).select(
        *_CHECK_KEYS,
        "diff",
        F.lit("missing_figure").alias("cause"),
        (F.col("diff") - or_zero("bars")).alias("bars"),
    )
    return (
        attributed_df.unionByName(residual_df, allowMissingColumns=True)
        .groupBy(*_CHECK_KEYS, "diff", "report_id", "previous_report_id", "cause")
        .agg(F.sum("bars").alias("bars"))
        .where(F.col("bars") != 0)
    )


def _discrepancy_terms(metrics_df: DataFrame) -> DataFrame:
    """Return the non-zero discrepancy terms for each report and check."""
    starting_inventory = F.col("starting_inventory")
    ending_inventory = F.col("ending_inventory")
    bars_sold = or_zero("bars_sold")
    balances_df = metrics_df.withColumns(
        {
            "opening": F.coalesce(starting_inventory, ending_inventory + bars_sold),
            "closing": F.coalesce(ending_inventory, starting_inventory - bars_sold),
            "own_error": starting_inventory - bars_sold - ending_inventory,
            "team_sales": F.col("pos_issued") - F.col("pos_outstanding"),
        }
    )
    lag_columns = (
        "report_id",
        "period_end",
        "opening",
        "closing",
        "own_error",
        "team_sales",
    )
    with_previous_df = add_preceding_max(
        with_order_blocks(balances_df),
        ["store_id"],
        ["report_id"],
        F.struct("report_order", *lag_columns),
    )

    inventory_gap = F.col("earlier.closing") - F.col("opening")
    pos_gap = (
        F.col("team_sales")
        - F.when(F.col("earlier").isNull(), 0).otherwise(F.col("earlier.team_sales"))
        - or_zero("pos_singles_sold")
    )
    pack_columns = PACK_BAR_COLUMNS.values()
    pack_error = sum(map(or_zero, pack_columns)) - bars_sold
    warehouse_error = (
        or_zero(ending_inventory) - or_zero("pos_issued") - or_zero("warehouse_bars")
    )
    report_error = F.col("own_error")
    # An edited balance causes two offsetting errors: one within its report and one between reports.
    is_edited_balance = (inventory_gap == -report_error) | (
        inventory_gap == -F.col("earlier.own_error")
    )
    gap_cause = F.when(is_edited_balance, "hand_edit").when(
        inventory_gap < 0, "restock"
    )
    is_pack_truncation = pack_error.between(-BARS_PER_PACK["box"], 1) & (
        F.abs(report_error) <= 1
    )
    terms = [
        _discrepancy_struct(
            "bars_breakdown",
            pack_error,
            _sales_mismatch_cause(pack_error, is_pack_truncation, *pack_columns),
        ),
        _discrepancy_struct(
            "inventory_balance",
            report_error,
            _sales_mismatch_cause(report_error, F.abs(report_error) == 1),
        ),
        _discrepancy_struct(
            "inventory_balance", inventory_gap, _carry_forward_mismatch_cause(gap_cause)
        ),
        _discrepancy_struct(
            "pos_balance",
            pos_gap,
            _carry_forward_mismatch_cause(_missing_metric_cause("pos_singles_sold")),
        ),
        _discrepancy_struct(
            "warehouse_balance",
            warehouse_error,
            _missing_metric_cause(
                "ending_inventory", "pos_issued", "warehouse_bars"
            ).otherwise("hand_edit"),
            if_latest=True,
        ),
        _discrepancy_struct(
            "negative_stock",
            -F.col("warehouse_bars"),
            F.when(warehouse_error == 0, "oversold").otherwise("hand_edit"),
            if_latest=True,
        ),
    ]
    previous_report_id = F.col("earlier.report_id").alias("previous_report_id")
    return with_previous_df.select(
        "store_id", "report_id", previous_report_id, F.inline(F.array(*terms))
    ).where(F.col("bars") != 0)


def _missing_metric_cause(*metric_columns: str) -> Column:
    return F.when(
        F.exists(F.array(*metric_columns), lambda value: value.isNull()),
        "missing_figure",
    )


def _sales_mismatch_cause(
    error: Column, is_truncated: Column, *metric_columns: str
) -> Column:
    """Classify a mismatch between a report's bars sold and its other metrics."""
    is_negated = (error > 0) & (error == -2 * F.col("bars_sold"))
    return F.when(is_negated, "negated_total").otherwise(
        _missing_metric_cause("bars_sold", *metric_columns)
        .when(is_truncated, "truncation")
        .otherwise("hand_edit")
    )


def _carry_forward_mismatch_cause(known_cause: Column) -> Column:
    """Classify a mismatch between a report's opening balance and the previous closing balance."""
    days_apart = F.datediff("period_start", "earlier.period_end")
    has_same_balances = (F.col("opening") == F.col("earlier.opening")) & (
        F.col("closing") == F.col("earlier.closing")
    )
    return (
        F.when(F.col("earlier").isNull(), "earlier_history")
        .when(has_same_balances, "copied_report")
        .when(F.col("period_start").isNull(), "undated_report")
        .when(known_cause.isNotNull(), known_cause)
        .when(days_apart > 1, "lost_report")
        .when(days_apart < 1, "overlapping_report")
        .otherwise("hand_edit")
    )


def _discrepancy_struct(
    check_name: str, bars: Column, cause: Column, if_latest: bool = False
) -> Column:
    return F.struct(
        F.lit(check_name).alias("check_name"),
        bars.alias("bars"),
        cause.alias("cause"),
        F.lit(if_latest).alias("if_latest"),
    )
