"""Jobs that track individual orders across all exports and bills."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from weekbook.functions.amounts import cast_decimals_to_double
from weekbook.operators import orders
from weekbook.operators.billing import indirect_cost_pools
from weekbook.rules import CURRENT_RULES, ORDER_KEYS, Rules
from weekbook.sources.tables import InputTables


def build_tracked_orders(
    tables: InputTables, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Return one row per order with its shipments and fulfilment status."""
    return orders.order_fulfilment(
        orders.order_book(tables.lines, rules), tables.charges
    )


def overlapping_exports(
    spark: SparkSession, data_dir: str, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Find orders duplicated across weekly exports, and therefore across reports."""
    exported_orders_df = orders.aggregate_exported_orders(
        InputTables(spark, data_dir).lines, rules
    )
    return cast_decimals_to_double(orders.find_overlapping_exports(exported_orders_df))


def order_fulfilment(
    spark: SparkSession, data_dir: str, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Join orders to their shipments from any period to identify late and unshipped orders."""
    return cast_decimals_to_double(
        build_tracked_orders(InputTables(spark, data_dir), rules).select(
            *ORDER_KEYS,
            "first_period",
            "shipments",
            "shipment_cost",
            "shipped_period",
            "status",
            "lag_days",
            "unshipped_quantity",
        )
    )


def fulfilled_period_financials(
    spark: SparkSession, data_dir: str, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Recognize each order once, in its fulfilment period, so costs are matched to revenue."""
    tracked_orders_df = build_tracked_orders(InputTables(spark, data_dir), rules)
    return cast_decimals_to_double(
        orders.fulfilled_financials(tracked_orders_df, rules)
    )


def open_order_backlog(
    spark: SparkSession, data_dir: str, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Return the count, value and age of unshipped orders at the end of each week."""
    tables = InputTables(spark, data_dir)
    return cast_decimals_to_double(
        orders.open_backlog(build_tracked_orders(tables, rules), tables.periods)
    )


def order_margins(
    spark: SparkSession, data_dir: str, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Compute profit and margin per order, counting each shipment once."""
    tracked_orders_df = build_tracked_orders(InputTables(spark, data_dir), rules)
    return cast_decimals_to_double(orders.order_margins(tracked_orders_df, rules))


def worst_orders(
    spark: SparkSession, data_dir: str, places: int = 10, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Return the orders with the largest losses for each store."""
    margins_df = orders.order_margins(
        build_tracked_orders(InputTables(spark, data_dir), rules), rules
    )
    return cast_decimals_to_double(orders.worst_orders(margins_df, places))


def shipping_recovery(
    spark: SparkSession, data_dir: str, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Compute the share of warehouse shipping costs paid by customers, by store and order size."""
    tracked_orders_df = build_tracked_orders(InputTables(spark, data_dir), rules)
    return cast_decimals_to_double(orders.shipping_recovery(tracked_orders_df))


def allocate_period_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each period's overhead and payment fee across its orders, exact to the cent."""
    tables = InputTables(spark, data_dir)
    cost_pools_df = indirect_cost_pools(tables.charges, tables.entries)
    return cast_decimals_to_double(
        orders.allocate_costs(
            orders.aggregate_exported_orders(tables.lines), cost_pools_df
        )
    )


def audit_order_sample(
    spark: SparkSession,
    data_dir: str,
    start: Decimal = Decimal(500),
    interval: Decimal = Decimal(1000),
) -> DataFrame:
    """Draw a deterministic monetary unit sample of orders for audit, weighted by order amount."""
    order_book_df = orders.order_book(InputTables(spark, data_dir).lines)
    return cast_decimals_to_double(
        orders.monetary_unit_sample(order_book_df, start, interval)
    )
