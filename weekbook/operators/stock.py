"""Stock balances for the warehouse and the sales team, which sells single bars in person (POS).

All inputs have one row per period, so a store's window partition holds one row per week regardless
of sales volume.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weekbook.functions.amounts import or_zero, safe_divide, truncate_amount
from weekbook.rules import BARS_PER_PACK, PERIOD_KEYS

POSITION_COLUMNS = [
    *PERIOD_KEYS,
    "sendout_bars",
    "singles_sold",
    "ending_inventory",
    "pos_to_sell",
    "pos_issued",
    "pos_outstanding",
    "warehouse_bars",
    "negative_stock",
]


def store_period_window() -> WindowSpec:
    """Return a per-store window ordered by period, with a default frame up to the current row."""
    return Window.partitionBy("store_id").orderBy("period_no")


def pos_position(summary_df: DataFrame) -> DataFrame:
    """Add sales-team and warehouse stock balances to each period, in whole bars.

    Singles sold in any channel are deducted from the team's stock. Singles sold by the team are
    deducted from the warehouse twice, once as sold and once as issued; :func:`floored_balances`
    separates team sales from warehouse sales.
    """
    truncated_df = summary_df.withColumns(
        {
            name: truncate_amount(name)
            for name in ("sendout_bars", "singles_sold", "ending_inventory")
        }
    )
    pos_to_sell = or_zero("pos_bars") + F.col("sendout_bars")
    pos_issued = or_zero("tot_pos_bars") + F.col("sendout_bars")
    warehouse_bars = F.col("ending_inventory") - pos_issued
    return truncated_df.withColumns(
        {
            "pos_to_sell": pos_to_sell,
            "pos_issued": pos_issued,
            "pos_outstanding": pos_to_sell - F.col("singles_sold"),
            "warehouse_bars": warehouse_bars,
            "negative_stock": warehouse_bars < 0,
        }
    )


def carry_forward_balances(summary_df: DataFrame) -> DataFrame:
    """Compute running balances from each store's first entered opening, ignoring later entries."""
    store_window = store_period_window()
    flagged_df = summary_df.withColumn(
        "opened", F.count("starting_inventory").over(store_window) > 0
    )

    def compute_running_balance(
        opening_column: str, delta: Column
    ) -> tuple[Column, Column]:
        closing = F.first(opening_column).over(store_window) + F.sum(delta).over(
            store_window
        )
        return closing - delta, closing

    sendout_bars = truncate_amount("sendout_bars")
    opening_inventory, closing_inventory = compute_running_balance(
        "starting_inventory", -F.col("bars_sold")
    )
    opening_pos, closing_pos = compute_running_balance(
        "pos_bars", sendout_bars - truncate_amount("singles_sold")
    )
    opening_issued, closing_issued = compute_running_balance(
        "tot_pos_bars", sendout_bars
    )
    return flagged_df.where("opened").select(
        *PERIOD_KEYS,
        opening_inventory.alias("opening_inventory"),
        opening_pos.alias("opening_pos"),
        opening_issued.alias("opening_issued"),
        closing_inventory.alias("ending_inventory"),
        closing_pos.alias("pos_outstanding"),
        closing_issued.alias("pos_issued"),
        (closing_inventory - closing_issued).alias("warehouse_bars"),
    )


def floored_balances(totals_df: DataFrame) -> DataFrame:
    """Compute sales-team stock floored at zero, and attribute singles sold to team or warehouse.

    The floored balance equals the running balance minus its lowest negative value so far, so window
    functions can compute it without iterating over weeks.
    """
    store_window = store_period_window()
    sendout_bars = F.col("sendout_bars")
    singles_sold = F.col("singles_sold")
    deficit = F.least(F.min("unfloored").over(store_window), F.lit(0))
    sold_from_pos = F.col("opening_pos") + sendout_bars - F.col("closing_pos")
    return (
        _sales_team_flows(totals_df)
        .withColumn("unfloored", F.sum(sendout_bars - singles_sold).over(store_window))
        .withColumn("closing_pos", F.col("unfloored") - deficit)
        .withColumn("opening_pos", F.lag("closing_pos", default=0).over(store_window))
        .select(
            *PERIOD_KEYS,
            "opening_pos",
            "sendout_bars",
            "singles_sold",
            sold_from_pos.alias("sold_from_pos"),
            (singles_sold - sold_from_pos).alias("sold_from_warehouse"),
            "closing_pos",
        )
    )


def fifo_stock_ageing(totals_df: DataFrame) -> DataFrame:
    """Compute the remaining quantity and age of each week's send-outs, assuming FIFO sales."""
    store_window = store_period_window()
    forward_window = store_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    lots_df = (
        _sales_team_flows(totals_df)
        .withColumns(
            {
                "sent": F.sum("sendout_bars").over(store_window),
                "sold": F.sum("singles_sold").over(store_window),
            }
        )
        .withColumn(
            "ahead", F.collect_list(F.struct("period_no", "sold")).over(forward_window)
        )
        .where(F.col("sendout_bars") > 0)
    )
    latest_week = F.array_max("ahead")
    cleared_period = F.array_min(
        F.filter("ahead", lambda week: week.sold >= F.col("sent"))
    ).period_no
    unsold_bars = F.greatest(F.col("sent") - latest_week.sold, F.lit(0))
    return lots_df.select(
        *PERIOD_KEYS,
        "sendout_bars",
        F.least("sendout_bars", unsold_bars).alias("remaining_bars"),
        cleared_period.alias("cleared_period"),
        (F.coalesce(cleared_period, latest_week.period_no) - F.col("period_no")).alias(
            "age_weeks"
        ),
    )


def stock_cover(
    position_df: DataFrame, sales_rate_df: DataFrame, target_weeks: int
) -> DataFrame:
    """Compute weeks of cover and cases to reorder for each store's latest week with known stock."""
    known_stock_df = position_df.where(F.col("warehouse_bars").isNotNull()).join(
        sales_rate_df, PERIOD_KEYS
    )
    columns = ("period_no", "warehouse_bars", "rate", "window_bars", "window_weeks")
    latest_df = known_stock_df.groupBy("store_id").agg(
        *(F.max_by(name, "period_no").alias(name) for name in columns)
    )
    stock = F.col("warehouse_bars")
    window_weeks = F.col("window_weeks")
    # Use the rate's numerator and denominator so its rounding error can't add an extra case.
    shortfall = (F.col("window_bars") * target_weeks - stock * window_weeks).cast(
        "decimal(26,4)"
    )
    cases_needed = F.ceil(
        shortfall / (window_weeks.cast("decimal(4,0)") * Decimal(BARS_PER_PACK["case"]))
    )
    weeks_of_cover = F.when(
        F.col("rate") > 0, safe_divide(F.greatest(stock, F.lit(0)), "rate")
    )
    return latest_df.select(
        *PERIOD_KEYS,
        "warehouse_bars",
        "rate",
        weeks_of_cover.alias("weeks_of_cover"),
        truncate_amount(F.greatest(cases_needed, F.lit(0))).alias("cases_to_order"),
    )


def _sales_team_flows(totals_df: DataFrame) -> DataFrame:
    """Select send-outs and singles sold in whole bars, clamping net returns to zero."""
    flow_columns = ("sendout_bars", "singles_sold")
    return totals_df.select(
        *PERIOD_KEYS,
        *(
            F.greatest(truncate_amount(name), F.lit(0)).alias(name)
            for name in flow_columns
        ),
    )
