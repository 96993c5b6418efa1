"""Cross-period order transformations: the order book, fulfilment and per-order profit.

The weekly ledger only joins an order to shipments on the same week's bill. These transformations
track an order across all exports and bills, and count it once.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weekbook.functions.amounts import PRODUCT_TOTAL_TYPE, or_zero, safe_divide, total
from weekbook.functions.charges import is_order_shipment, shipment_cost
from weekbook.functions.dates import parse_bill_date, paid_day
from weekbook.functions.packs import total_cogs
from weekbook.operators.ledger import project_order_lines, row_revenue
from weekbook.operators.skew import (
    assign_range_blocks,
    skew_aware_join,
    add_running_sum,
)
from weekbook.operators.stock import store_period_window
from weekbook.rules import (
    BARS_PER_PACK,
    CURRENT_RULES,
    IN_PERSON_SOURCE,
    ORDER_KEYS,
    PERIOD_KEYS,
    Rules,
)
from weekbook.session import checkpoint

ORDER_BOOK_FIELDS = [
    "line_count",
    "quantity",
    "bars",
    "paid_at",
    "email",
    "source",
    "shipping",
    "tax",
    "total",
    "revenue",
]
ORDER_BOOK_COLUMNS = [*ORDER_KEYS, "first_period", "last_period", *ORDER_BOOK_FIELDS]

# Derived from the order header's string columns before aggregating. Spark uses sort aggregation for
# strings but hash aggregation for fixed-width types, so steps that need only these run several
# times faster.
ORDER_HEADER_DERIVED_FIELDS = ["paid_day", "in_person"]

# Exports populate these fields only on an order's first line.
ORDER_HEADER_FIELDS = [
    "paid_at",
    "email",
    "source",
    "subtotal",
    "discount",
    "shipping",
    "tax",
    "total",
]


def aggregate_exported_orders(
    lines_df: DataFrame, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Return one row per non-null order name and export, with header fields and line totals."""
    line_value = F.col("line_item_quantity") * F.col("line_item_price")
    derived_cols = {
        "paid_at": F.col("order_date"),
        "paid_day": paid_day(F.col("order_date")),
        "in_person": F.col("source") == IN_PERSON_SOURCE,
    }
    return (
        project_order_lines(lines_df, rules)
        .where(F.col("order_id").isNotNull())
        .withColumns(derived_cols)
        .groupBy(*PERIOD_KEYS, F.col("order_id").alias("order_name"))
        .agg(
            F.count("*").alias("line_count"),
            total("line_item_quantity").alias("quantity"),
            total("total_bars_sold").alias("bars"),
            total(row_revenue()).alias("ledger_revenue"),
            F.when(
                F.bool_and(line_value.isNotNull()),
                total(line_value, PRODUCT_TOTAL_TYPE),
            ).alias("goods"),
            *(
                F.min_by(name, "line_id").alias(name)
                for name in (*ORDER_HEADER_FIELDS, *ORDER_HEADER_DERIVED_FIELDS)
            ),
        )
        .withColumn("revenue", row_revenue())
    )


def order_book(lines_df: DataFrame, rules: Rules = CURRENT_RULES) -> DataFrame:
    """Return one row per order, taken from its latest export."""
    return deduplicate_exported_orders(aggregate_exported_orders(lines_df, rules))


def deduplicate_exported_orders(exports_df: DataFrame) -> DataFrame:
    """Build the order book from :func:`aggregate_exported_orders`, keeping each order's latest row."""
    return (
        exports_df.withColumns(
            {
                "first_period": F.min("period_no").over(_order_exports_window()),
                "last_period": F.col("period_no"),
                "next_period": F.lead("period_no").over(_order_exports_window()),
            }
        )
        .where(F.col("next_period").isNull())
        .select(*ORDER_BOOK_COLUMNS, *ORDER_HEADER_DERIVED_FIELDS)
    )


def merge_orders(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the rows to upsert into the stored order book, preferring the later export.

    Matching reads only the keys and the two period columns of the stored book. Full rows are needed
    when a late-arriving export moves an order's ``first_period`` earlier, and are read only from
    the affected weeks. An export that is neither an order's latest nor its first produces no row.
    """
    first_period = F.col("first_period")
    last_period = F.col("last_period")
    stored_periods_df = stored_df.select(
        *ORDER_KEYS, first_period.alias("known_since"), last_period.alias("known_until")
    )
    joined_df = checkpoint(incoming_df.join(stored_periods_df, ORDER_KEYS, "left"))
    is_stale = F.coalesce(last_period < F.col("known_until"), F.lit(False))
    latest_df = joined_df.where(~is_stale).withColumn(
        "first_period", F.least(first_period, "known_since")
    )
    earlier_df = joined_df.where(is_stale & (first_period < F.col("known_since")))
    affected_periods = [
        period for (period,) in earlier_df.select("known_until").distinct().collect()
    ]
    backdated_df = (
        stored_df.where(last_period.isin(affected_periods))
        .drop("first_period")
        .join(earlier_df.select(*ORDER_KEYS, first_period), ORDER_KEYS)
    )
    return latest_df.select(*incoming_df.columns).unionByName(backdated_df)


def find_overlapping_exports(exports_df: DataFrame) -> DataFrame:
    """Return orders that also appear in an earlier export, with the double-counted amounts."""
    exports_window = _order_exports_window()
    return exports_df.select(
        *PERIOD_KEYS,
        "order_name",
        F.lag("period_no").over(exports_window).alias("previous_period"),
        F.col("ledger_revenue").alias("recounted_revenue"),
        F.col("bars").alias("recounted_bars"),
        (~F.col("total").eqNullSafe(F.lag("total").over(exports_window))).alias(
            "total_changed"
        ),
    ).where(F.col("previous_period").isNotNull())


def order_fulfilment(order_book_df: DataFrame, charges_df: DataFrame) -> DataFrame:
    """Enrich each order with its shipment totals across all bills and a fulfilment ``status``.

    Both sides are first aggregated to one row per order, so the join needs no additional shuffle.
    """
    shipment_totals_df = (
        charges_df.where(is_order_shipment())
        .groupBy("store_id", F.col("store_order_number").alias("order_name"))
        .agg(
            F.count("*").alias("shipments"),
            total(shipment_cost()).alias("shipment_cost"),
            total("total_quantity").alias("shipped_quantity"),
            F.min("period_no").alias("shipped_period"),
            F.min(parse_bill_date(F.col("actual_shipment_date"))).alias("shipped_day"),
        )
    )
    status = (
        F.when(F.col("shipped_period") > F.col("first_period"), "late")
        .when(F.col("shipped_period").isNotNull(), "on_time")
        .when(F.col("in_person"), "in_person")
        .otherwise("open")
    )
    return order_book_df.join(shipment_totals_df, ORDER_KEYS, "left").withColumns(
        {
            "shipments": or_zero("shipments"),
            "shipment_cost": or_zero("shipment_cost"),
            "status": status,
            "lag_days": F.datediff("shipped_day", "paid_day"),
            "unshipped_quantity": F.col("quantity") - or_zero("shipped_quantity"),
        }
    )


def fulfilled_financials(
    orders_df: DataFrame, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Aggregate the financials of fulfilled orders by store and fulfilment period."""
    cogs = total_cogs(F.col("bars_sold"), rules)
    gross_revenue = F.col("revenue") + F.col("shipping_collected")
    return (
        orders_df.where(F.col("status") != "open")
        .groupBy(
            "store_id", F.greatest("first_period", "shipped_period").alias("period_no")
        )
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(F.col("status") == "late").alias("late_orders"),
            total("revenue").alias("revenue"),
            total("shipping").alias("shipping_collected"),
            total("bars").alias("bars_sold"),
            total("shipment_cost").alias("shipment_cost"),
        )
        .withColumns(
            {
                "cogs": cogs,
                "order_profit": gross_revenue - cogs - F.col("shipment_cost"),
            }
        )
    )


def open_backlog(orders_df: DataFrame, periods_df: DataFrame) -> DataFrame:
    """Compute the backlog of unshipped orders at the end of each of the given periods.

    An order contributes a positive delta in the week it is placed and a negative one in the week it
    ships. The backlog is a running sum of those per store, which avoids joining orders to periods.
    """
    unshipped_sentinel = F.lit(2**31)

    def build_delta(period_col: str, sign: int, open_until: Column) -> Column:
        return F.struct(
            F.col(period_col).alias("period_no"),
            F.lit(sign).alias("open_orders"),
            (F.col("revenue") * sign).alias("open_revenue"),
            (F.col("bars") * sign).alias("open_bars"),
            open_until.cast("bigint").alias("open_until"),
        )

    placed_delta = build_delta(
        "first_period", 1, F.coalesce("shipped_period", unshipped_sentinel)
    )
    shipped_delta = build_delta("shipped_period", -1, F.lit(None))
    measure_cols = ("open_orders", "open_revenue", "open_bars")
    weekly_deltas_df = (
        orders_df.where(F.col("status").isin("open", "late"))
        .select("store_id", F.inline(F.array(placed_delta, shipped_delta)))
        .where(F.col("period_no").isNotNull())
        .unionByName(periods_df.select(*PERIOD_KEYS), allowMissingColumns=True)
        .groupBy(*PERIOD_KEYS)
        .agg(
            *(F.sum(name).alias(name) for name in measure_cols),
            F.max("open_until").alias("until"),
        )
    )
    cohorts = F.collect_list(F.struct("period_no", "until")).over(store_period_window())
    open_cohorts = F.filter("intakes", lambda cohort: cohort.until > F.col("period_no"))
    return weekly_deltas_df.withColumn("intakes", cohorts).select(
        *PERIOD_KEYS,
        *(
            or_zero(F.sum(name).over(store_period_window())).alias(name)
            for name in measure_cols
        ),
        (F.col("period_no") - F.array_min(open_cohorts).period_no).alias(
            "oldest_weeks"
        ),
    )


def order_margins(orders_df: DataFrame, rules: Rules = CURRENT_RULES) -> DataFrame:
    """Compute each order's profit and margin before overhead and payment fees."""
    gross_revenue = F.col("revenue") + F.col("shipping")
    cogs = total_cogs(F.col("bars"), rules)
    profit = gross_revenue - cogs - F.col("shipment_cost")
    return orders_df.select(
        *ORDER_KEYS,
        "first_period",
        "status",
        gross_revenue.alias("gross_revenue"),
        cogs.alias("cogs"),
        "shipment_cost",
        profit.alias("profit"),
        safe_divide(profit, gross_revenue).alias("margin"),
    )


def worst_orders(margins_df: DataFrame, top_n: int) -> DataFrame:
    """Return each store's ``top_n`` orders by loss, with their share of its total losses."""
    losses_df = checkpoint(
        margins_df.withColumn("loss", F.round(-F.col("profit"), 2))
        .where(F.col("loss") > 0)
        .select(*ORDER_KEYS, "gross_revenue", "shipment_cost", "loss")
    )
    # Spark also applies the rank limit before the shuffle, so even a large store shuffles few rows.
    loss_rank = F.row_number().over(
        Window.partitionBy("store_id").orderBy(F.desc("loss"), "order_name")
    )
    top_losses_df = losses_df.withColumn("place", loss_rank).where(
        F.col("place") <= top_n
    )
    store_totals_df = losses_df.groupBy("store_id").agg(
        F.sum("loss").alias("all_losses")
    )
    return top_losses_df.join(store_totals_df, "store_id").select(
        "store_id",
        "place",
        "order_name",
        "gross_revenue",
        "shipment_cost",
        "loss",
        safe_divide("loss", "all_losses").alias("share_of_losses"),
    )


def shipping_recovery(orders_df: DataFrame) -> DataFrame:
    """Compute the share of shipping cost paid by buyers, by store and order size."""
    bars = F.col("bars")
    bars_per_box = BARS_PER_PACK["box"]
    bars_per_case = BARS_PER_PACK["case"]
    size_band = (
        F.when(bars < bars_per_box, "under_box")
        .when(bars < 2 * bars_per_box, "one_box")
        .when(bars < bars_per_case, "several_boxes")
        .otherwise("case_or_more")
    )
    return (
        orders_df.where(F.col("shipments") > 0)
        .groupBy("store_id", size_band.alias("size_band"))
        .agg(
            F.count("*").alias("order_count"),
            total("shipping").alias("shipping_collected"),
            total("shipment_cost").alias("shipment_cost"),
            F.count_if(F.col("shipment_cost") > or_zero("shipping")).alias(
                "subsidised_orders"
            ),
        )
        .withColumn("recovery", safe_divide("shipping_collected", "shipment_cost"))
    )


def allocate_costs(exports_df: DataFrame, cost_pools_df: DataFrame) -> DataFrame:
    """Allocate each period's cost ``pool`` to its orders pro rata by revenue, in whole cents.

    Uses the largest remainder method so that allocations sum exactly to the pool: shares are
    rounded down and leftover cents go to the largest remainders. All arithmetic is on integers,
    and ranking is done per block, so it scales to periods of any size.
    """
    weights_df = checkpoint(
        exports_df.select(
            *PERIOD_KEYS, "order_name", F.greatest("revenue", F.lit(0)).alias("weight")
        )
    )
    period_totals_df = (
        weights_df.groupBy(*PERIOD_KEYS)
        .agg(total("weight").alias("all_weight"), F.count("*").alias("orders"))
        .join(cost_pools_df, PERIOD_KEYS, "left")
        .withColumn("pool", F.round(or_zero("pool") * 100).cast("decimal(19,0)"))
    )
    all_weights_zero = F.col("all_weight") == 0
    weight = F.when(all_weights_zero, 1).otherwise(F.col("weight"))
    total_weight = F.when(all_weights_zero, F.col("orders")).otherwise(
        F.col("all_weight")
    )
    numerator = F.abs("pool") * (weight * 10_000).cast("decimal(18,0)")
    shares_df = skew_aware_join(weights_df, period_totals_df, PERIOD_KEYS).select(
        *PERIOD_KEYS,
        "order_name",
        "pool",
        weight.alias("weight"),
        numerator.alias("claim"),
        (total_weight * 10_000).cast("decimal(24,0)").alias("divisor"),
    )
    remainder_order = [F.desc("remainder"), "order_name"]
    shares_df = assign_range_blocks(
        shares_df.selectExpr(
            *PERIOD_KEYS,
            "order_name",
            "pool",
            "weight",
            "claim div divisor AS cents",
            "claim % divisor AS remainder",
        ),
        *PERIOD_KEYS,
        *remainder_order,
    )
    base_totals_df = shares_df.groupBy(*PERIOD_KEYS).agg(F.sum("cents").alias("given"))
    ranked_df = skew_aware_join(
        add_running_sum(shares_df, PERIOD_KEYS, remainder_order, F.lit(1)),
        base_totals_df,
        PERIOD_KEYS,
    )
    extra_cent = (F.col("running") <= F.abs("pool") - F.col("given")).cast("bigint")
    allocated_cents = F.signum("pool").cast("bigint") * (F.col("cents") + extra_cent)
    return ranked_df.select(
        *PERIOD_KEYS, "order_name", "weight", allocated_cents.alias("allocated_cents")
    )


def monetary_unit_sample(
    order_book_df: DataFrame, start: Decimal, interval: Decimal
) -> DataFrame:
    """Draw a monetary-unit sample: orders where a store's running total reaches a sampling point."""
    if start <= 0 or interval <= 0:
        raise ValueError("start and interval must be positive")

    def count_sampling_points(amount: Column) -> Column:
        point_count = F.call_function("div", amount - start, F.lit(interval)) + 1
        return F.when(amount >= start, point_count).otherwise(0)

    order_by = ["first_period", "order_name"]
    paid_orders_df = order_book_df.where(F.col("total") > 0).select(
        *ORDER_KEYS, "first_period", "total"
    )
    running_total = F.col("running")
    hits = count_sampling_points(running_total) - count_sampling_points(
        running_total - F.col("total")
    )
    partitioned_df = assign_range_blocks(paid_orders_df, "store_id", *order_by)
    return (
        add_running_sum(partitioned_df, ["store_id"], order_by, F.col("total"))
        .select(
            *ORDER_KEYS,
            "first_period",
            "total",
            running_total.alias("running_total"),
            hits.alias("hits"),
        )
        .where(F.col("hits") > 0)
    )


def _order_exports_window() -> WindowSpec:
    """Return a window over an order's exports, oldest first.

    Each partition has at most one row per week, regardless of the order's line count.
    """
    return Window.partitionBy(*ORDER_KEYS).orderBy("period_no")
