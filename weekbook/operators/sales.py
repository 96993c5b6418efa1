"""Sales aggregations by channel, month, cohort, price and week."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekbook.functions.amounts import (
    PRODUCT_TOTAL_TYPE,
    TOTAL,
    safe_divide,
    total,
    totals,
)
from weekbook.functions.cells import folded, null_if_empty
from weekbook.functions.dates import paid_day, paid_day_utc
from weekbook.functions.packs import classify_pack, total_cogs
from weekbook.operators.ledger import PACK_COLUMN, project_order_lines, row_revenue
from weekbook.operators.stock import store_period_window
from weekbook.operators.summary import booked, booked_shipment_cost
from weekbook.rules import CURRENT_RULES, PERIOD_KEYS, SENDOUT_SOURCE, Rules

SALES_RATE_WINDOW_WEEKS = 4

# 2^14 registers estimate the distinct buyer count with about 0.8% relative error.
BUYER_SKETCH_LG_K = 14

# Tracking this many prices bounds each count's error to 0.1% of the lines. A 0.75% threshold
# therefore includes every price with a share above 1% and none below 0.5%.
MAX_PRICES_TRACKED = 4_096
FREQUENT_PRICE_MIN_SHARE = 0.0075


def channel() -> Column:
    """Normalize the case and whitespace of ``source`` to get a channel name."""
    return F.coalesce(null_if_empty(folded("source")), F.lit("unknown"))


def buyer() -> Column:
    """Return the normalized ``email`` as a buyer identifier, or null if it is missing."""
    return null_if_empty(folded("email"))


def channel_financials(
    activity_df: DataFrame, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Break down each period's financial summary by the channel on the order header."""
    gross_revenue = F.col("revenue") + F.col("shipping_collected")
    cogs = total_cogs(F.col("bars_sold"), rules)
    contribution = gross_revenue - cogs - F.col("shipment_cost")
    return (
        activity_df.where(F.col("items") * F.col("item_repeats") > 0)
        .groupBy(*PERIOD_KEYS, channel().alias("channel"))
        .agg(
            *booked("revenue", "shipping_collected", "taxes_collected", "bars_sold"),
            booked_shipment_cost().alias("shipment_cost"),
        )
        .select(
            *PERIOD_KEYS,
            "channel",
            "revenue",
            "shipping_collected",
            "taxes_collected",
            cogs.alias("cogs"),
            "shipment_cost",
            "bars_sold",
            contribution.alias("contribution"),
            safe_divide(contribution, gross_revenue).alias("margin"),
        )
    )


def weekly_bars_ordered(lines_df: DataFrame, rules: Rules = CURRENT_RULES) -> DataFrame:
    """Sum the bars ordered in each period, excluding the sales team's internal purchases."""
    orphan_line_source = F.when(F.col("order_id").isNull(), F.col("source")).alias(
        "own_source"
    )
    return (
        project_order_lines(lines_df, rules)
        .withColumn("internal", channel() == SENDOUT_SOURCE)
        .groupBy(*PERIOD_KEYS, "order_id", orphan_line_source)
        .agg(
            F.min_by("internal", "line_id").alias("internal"),
            *totals("total_bars_sold"),
        )
        .groupBy(*PERIOD_KEYS)
        .agg(total(F.when(~F.col("internal"), F.col("total_bars_sold"))).alias("bars"))
    )


def add_rolling_sales_rate(
    weekly_df: DataFrame, window_weeks: int = SALES_RATE_WINDOW_WEEKS
) -> DataFrame:
    """Add the rolling mean of bars over ``window_weeks`` calendar weeks and week-over-week growth."""
    store_window = store_period_window()
    weeks_elapsed = (
        F.col("period_no").cast("bigint") - F.min("period_no").over(store_window) + 1
    )
    previous_bars = F.max("bars").over(store_window.rangeBetween(-1, -1))
    return weekly_df.withColumns(
        {
            "window_bars": F.sum("bars")
            .over(store_window.rangeBetween(1 - window_weeks, 0))
            .cast(TOTAL),
            "window_weeks": F.least(weeks_elapsed, F.lit(window_weeks)),
            "growth": safe_divide(F.col("bars") - previous_bars, previous_bars),
        }
    ).withColumn("rate", safe_divide("window_bars", "window_weeks"))


def daily_revenue(lines_df: DataFrame) -> DataFrame:
    """Aggregate payments by store and UTC day. Supports both batch and streaming input."""
    return (
        project_order_lines(lines_df)
        .where(paid_day(F.col("order_date")).isNotNull())
        .groupBy("store_id", paid_day_utc(F.col("order_date")).alias("paid_date"))
        .agg(
            F.count("*").alias("payments"),
            total(row_revenue()).alias("revenue"),
            total("shipping").alias("shipping_collected"),
            total("tax").alias("taxes_collected"),
        )
    )


def monthly_revenue_and_tax(order_book_df: DataFrame) -> DataFrame:
    """Aggregate orders by store and payment month (no time zone conversion), with year-to-date tax."""
    paid_month = F.substring(paid_day(F.col("paid_at")).cast("string"), 1, 7)
    year_window = Window.partitionBy(
        "store_id", F.substring("paid_month", 1, 4)
    ).orderBy("paid_month")
    ytd_taxes = F.when(
        F.col("paid_month").isNotNull(), F.sum("taxes_collected").over(year_window)
    )
    return (
        order_book_df.groupBy("store_id", paid_month.alias("paid_month"))
        .agg(
            F.count("*").alias("order_count"),
            total("revenue").alias("revenue"),
            total("shipping").alias("shipping_collected"),
            total("tax").alias("taxes_collected"),
        )
        .withColumn("taxes_year_to_date", ytd_taxes)
        .fillna({"paid_month": "undated"})
    )


def buyer_cohorts(order_book_df: DataFrame) -> DataFrame:
    """Aggregate orders and retention by buyer cohort (week of first order) and weeks since.

    Orders are pre-aggregated to one row per buyer and week, so a shared guest email causes no skew.
    """
    cohort_period = F.min("first_period").over(Window.partitionBy("store_id", "buyer"))
    cohort_window = Window.partitionBy("store_id", "cohort_period").orderBy(
        "weeks_since"
    )
    return (
        order_book_df.groupBy("store_id", buyer().alias("buyer"), "first_period")
        .agg(F.count("*").alias("order_count"), *totals("revenue"))
        .where(F.col("buyer").isNotNull())
        .withColumn("cohort_period", cohort_period)
        .withColumn("weeks_since", F.col("first_period") - F.col("cohort_period"))
        .groupBy("store_id", "cohort_period", "weeks_since")
        .agg(
            F.count("*").alias("buyers"),
            F.sum("order_count").alias("order_count"),
            *totals("revenue"),
        )
        .withColumn(
            "retention", safe_divide("buyers", F.first("buyers").over(cohort_window))
        )
    )


def buyer_sketches(lines_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of buyers per period, and count the lines that have a buyer."""
    return (
        lines_df.select(*PERIOD_KEYS, buyer().alias("buyer"))
        .groupBy(*PERIOD_KEYS)
        .agg(
            F.count("buyer").alias("line_count"),
            F.hll_sketch_agg("buyer", BUYER_SKETCH_LG_K).alias("sketch"),
        )
        .where(F.col("line_count") > 0)
    )


def estimate_distinct_buyers(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct buyers per period, per store and overall by merging the sketches."""
    grain = F.when(F.grouping("store_id") == 1, "all").when(
        F.grouping("period_no") == 1, "store"
    )
    return (
        sketches_df.rollup(*PERIOD_KEYS)
        .agg(
            grain.otherwise("period").alias("grain"),
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        )
        .select("grain", *PERIOD_KEYS, "line_count", "buyers")
    )


def frequent_prices(lines_df: DataFrame, rules: Rules = CURRENT_RULES) -> DataFrame:
    """Find the prices on about 1% or more of a week's lines, using a weekly frequent-items sketch."""
    k = F.lit(int(1 / FREQUENT_PRICE_MIN_SHARE) * 2)
    top_prices = F.call_function(
        "approx_top_k", F.col("lineitem_price"), k, F.lit(MAX_PRICES_TRACKED)
    )
    return (
        lines_df.where(F.col("lineitem_price").isNotNull())
        .groupBy("period_no")
        .agg(F.count("*").alias("priced_lines"), top_prices.alias("top"))
        .select("period_no", "priced_lines", F.inline("top"))
        .where(F.col("count") >= FREQUENT_PRICE_MIN_SHARE * F.col("priced_lines"))
        .select(
            "period_no",
            F.col("item").alias("price"),
            classify_pack(F.col("item"), rules.line_bands).alias("pack"),
            "priced_lines",
            F.col("count").alias("line_count"),
        )
    )


def unclassified_prices(lines_df: DataFrame, rules: Rules = CURRENT_RULES) -> DataFrame:
    """Summarize the lines whose price matches no pack band, by store and gap between bands."""
    price = F.col("line_item_price")
    quantity = F.col("line_item_quantity")
    bands = rules.line_bands
    gap = F.when(F.col(PACK_COLUMN).isNotNull(), None).when(price.isNull(), "no_price")
    for lower, upper in zip(bands, bands[1:]):
        gap = gap.when(price <= upper.above, f"{lower.pack}_to_{upper.pack}")
    gap = gap.otherwise(f"above_{bands[-1].pack}")
    store_line_count = F.sum("line_count").over(Window.partitionBy("store_id"))
    return (
        project_order_lines(lines_df, rules)
        .groupBy(
            "store_id",
            gap.alias("gap"),
            F.when(F.col(PACK_COLUMN).isNull(), price).alias("price"),
        )
        .agg(
            F.count("*").alias("lines"),
            total(quantity).alias("quantity"),
            total(quantity * price, PRODUCT_TOTAL_TYPE).alias("line_value"),
        )
        .groupBy("store_id", "gap")
        .agg(
            F.sum("lines").alias("line_count"),
            *totals("quantity"),
            *totals("line_value", data_type=PRODUCT_TOTAL_TYPE),
            F.min_by("price", F.struct(-F.col("lines"), "price")).alias(
                "commonest_price"
            ),
        )
        .withColumn("line_share", safe_divide("line_count", store_line_count))
        .where(F.col("gap").isNotNull())
    )
