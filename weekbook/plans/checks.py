"""Reconciliation and data quality jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbook.functions.amounts import cast_decimals_to_double
from weekbook.functions.cells import number
from weekbook.operators import archive, checks, consolidation, stock_breaks
from weekbook.operators.inputs import billing_periods
from weekbook.operators.ledger import normalize_ledger_schema, project_order_lines
from weekbook.operators.metrics import report_figures
from weekbook.operators.orders import aggregate_exported_orders
from weekbook.operators.stock import pos_position
from weekbook.plans.consolidation import extract_report_metrics
from weekbook.plans.periods import summarize_tables
from weekbook.rules import CURRENT_RULES, Rules
from weekbook.session import checkpoint
from weekbook.sources.layouts import ORDER_LINES, WAREHOUSE_CHARGES, TableSchema
from weekbook.sources.tables import InputTables


def check_units_vs_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile case, box and single counts between each saved ledger and its saved summary."""
    tables = InputTables(spark, data_dir)
    ledger_df = normalize_ledger_schema(tables.saved_ledger)
    return checks.check_units_vs_ledger(tables.saved_summaries, ledger_df)


def check_saved_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each saved summary's amounts and bar counts with its saved ledger."""
    tables = InputTables(spark, data_dir)
    ledger_df = normalize_ledger_schema(tables.saved_ledger)
    return cast_decimals_to_double(
        checks.check_saved_summaries(tables.saved_summaries, ledger_df)
    )


def check_report_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each archived report's revenue and profit lines add up."""
    metrics_df = extract_report_metrics(InputTables(spark, data_dir).archive)
    return cast_decimals_to_double(checks.check_report_identities(metrics_df))


def check_report_vs_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each archived report's revenue and COGS with the ledger in the same workbook."""
    archive_tables = InputTables(spark, data_dir).archive
    reports_df = checkpoint(
        archive.select_report_sheets(archive_tables).where(
            F.col("ledger_sheet").isNotNull()
        )
    )
    ledgers_df = archive.union_period_ledgers(reports_df, archive_tables.rows)
    return cast_decimals_to_double(
        checks.check_report_vs_ledger(
            report_figures(reports_df, archive_tables.rows), ledgers_df
        )
    )


def check_stock_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five reconciliations on each store's consolidated stock to detect missing reports."""
    metrics_df = extract_report_metrics(InputTables(spark, data_dir).archive)
    return consolidation.check_stock_rollups(
        consolidation.aggregate_store_totals(metrics_df)
    )


def explain_stock_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace failed stock reconciliations to restocks, missing or duplicate reports, and edits."""
    return stock_breaks.explain_stock_breaks(
        extract_report_metrics(InputTables(spark, data_dir).archive)
    )


def report_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps and overlaps in each store's series of archived reports."""
    return archive.find_period_gaps(
        archive.select_sheet_by_name(InputTables(spark, data_dir).archive)
    )


def check_opening_balances(
    spark: SparkSession, data_dir: str, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Find owner-entered opening balances that differ from the prior period's closing balances."""
    summary_df = summarize_tables(InputTables(spark, data_dir), rules)
    return checks.check_opening_balances(pos_position(summary_df))


def check_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose subtotal or total doesn't match their lines or can't be validated."""
    orders_df = aggregate_exported_orders(InputTables(spark, data_dir).lines)
    return cast_decimals_to_double(checks.check_order_totals(orders_df))


def pasted_order_lines(
    spark: SparkSession, data_dir: str, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Find orders duplicated within an export, with the resulting excess revenue and bars."""
    ledger_df = project_order_lines(InputTables(spark, data_dir).lines, rules)
    return cast_decimals_to_double(checks.pasted_order_lines(ledger_df))


def misfiled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders booked outside the week they were paid in, and those that can't be validated."""
    tables = InputTables(spark, data_dir)
    periods_df = billing_periods(tables.charges, tables.entries)
    return cast_decimals_to_double(
        checks.misfiled_orders(aggregate_exported_orders(tables.lines), periods_df)
    )


def bad_number_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the amounts and quantities excluded from totals because they aren't numeric."""
    tables = InputTables(spark, data_dir)

    def profile_table(schema: TableSchema) -> DataFrame:
        numeric_columns = [
            name for name, parser in schema.cells.items() if parser is number
        ]
        counts_df = checks.profile_numeric_cells(tables.raw(schema), numeric_columns)
        return counts_df.select(F.lit(schema.name).alias("table_name"), "*")

    return profile_table(ORDER_LINES).unionByName(profile_table(WAREHOUSE_CHARGES))
