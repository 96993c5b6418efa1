"""Jobs that track stock at the warehouse and with the sales team."""

from pyspark.sql import DataFrame, SparkSession

from weekbook.functions.amounts import cast_decimals_to_double
from weekbook.operators import stock
from weekbook.operators.sales import add_rolling_sales_rate, weekly_bars_ordered
from weekbook.operators.summary import period_totals
from weekbook.plans.periods import summarize_tables
from weekbook.rules import CURRENT_RULES, Rules
from weekbook.sources.tables import InputTables


def pos_position(
    spark: SparkSession, data_dir: str, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Compute bars issued to and held by the sales team, and warehouse stock, per period."""
    position = stock.pos_position(summarize_tables(InputTables(spark, data_dir), rules))
    return position.select(*stock.POSITION_COLUMNS)


def carry_forward_balances(
    spark: SparkSession, data_dir: str, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Carry balances forward each week, so owners only enter their initial opening balances."""
    summary = summarize_tables(InputTables(spark, data_dir), rules)
    return cast_decimals_to_double(stock.carry_forward_balances(summary))


def pos_floored_balances(
    spark: SparkSession, data_dir: str, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Compute sales-team stock floored at zero, to separate team sales from warehouse sales."""
    tables = InputTables(spark, data_dir)
    return stock.floored_balances(period_totals(tables.lines, tables.charges, rules))


def pos_stock_ageing(
    spark: SparkSession, data_dir: str, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Compute the remaining quantity and age of each week's sales-team send-outs, using FIFO."""
    tables = InputTables(spark, data_dir)
    return stock.fifo_stock_ageing(period_totals(tables.lines, tables.charges, rules))


def stock_cover(
    spark: SparkSession,
    data_dir: str,
    target_weeks: int = 8,
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Compute each store's weeks of warehouse cover and the cases to order for ``target_weeks``."""
    tables = InputTables(spark, data_dir)
    position = stock.pos_position(summarize_tables(tables, rules))
    sales_rate = add_rolling_sales_rate(weekly_bars_ordered(tables.lines, rules))
    return cast_decimals_to_double(
        stock.stock_cover(position, sales_rate, target_weeks)
    )
