"""Sales analytics jobs by channel, period, price and buyer."""

from pyspark.sql import DataFrame, SparkSession

from weekbook.functions.amounts import cast_decimals_to_double
from weekbook.operators import sales
from weekbook.operators.orders import order_book
from weekbook.operators.summary import build_activity_rows, build_order_activity
from weekbook.rules import CURRENT_RULES, PERIOD_KEYS, Rules
from weekbook.session import resolve_output_dir
from weekbook.sinks.tables import save_table
from weekbook.sources.tables import InputTables


def channel_financials(
    spark: SparkSession, data_dir: str, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Compute revenue, costs and contribution per sales channel and period."""
    tables = InputTables(spark, data_dir)
    activity = build_order_activity(
        build_activity_rows(tables.lines, tables.charges, rules), rules
    )
    return cast_decimals_to_double(sales.channel_financials(activity, rules))


def weekly_sales_rate(
    spark: SparkSession, data_dir: str, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Compute weekly bars sold and a four-week rate, excluding samples and internal purchases."""
    weekly_sales = sales.add_rolling_sales_rate(
        sales.weekly_bars_ordered(InputTables(spark, data_dir).lines, rules)
    )
    return cast_decimals_to_double(
        weekly_sales.select(*PERIOD_KEYS, "bars", "rate", "growth")
    )


def monthly_revenue_and_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and tax by calendar month of payment, with year-to-date tax for filing."""
    return cast_decimals_to_double(
        sales.monthly_revenue_and_tax(order_book(InputTables(spark, data_dir).lines))
    )


def buyer_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue for each weekly cohort of new buyers."""
    return cast_decimals_to_double(
        sales.buyer_cohorts(order_book(InputTables(spark, data_dir).lines))
    )


def unclassified_prices(
    spark: SparkSession, data_dir: str, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Report sales priced outside every pack band, which add revenue but do not reduce stock."""
    return cast_decimals_to_double(
        sales.unclassified_prices(InputTables(spark, data_dir).lines, rules)
    )


def approx_frequent_prices(
    spark: SparkSession, data_dir: str, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Find each week's most frequent prices across all stores, to keep the price bands current."""
    return cast_decimals_to_double(
        sales.frequent_prices(InputTables(spark, data_dir).lines, rules)
    )


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per week, per store and overall.

    Writes ``buyer_sketches``, one per period, which can be merged over any set of periods.
    """
    sketches = sales.buyer_sketches(InputTables(spark, data_dir).lines)
    path = f"{resolve_output_dir(spark, output_dir)}/buyer_sketches"
    return sales.estimate_distinct_buyers(save_table(sketches, path))
