"""Jobs that build summaries, statements and store owners' workbooks from loaded periods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbook.functions.amounts import cast_decimals_to_double
from weekbook.operators import consolidation, inputs, statement
from weekbook.operators.ledger import ENTRY_COLUMNS, master_ledger
from weekbook.operators.summary import SUMMARY_COLUMNS, compare_rules, summarize
from weekbook.rules import CURRENT_RULES, LEGACY_RULES, PERIOD_KEYS, Rules
from weekbook.session import checkpoint, resolve_output_dir, tuned, wide_row_settings
from weekbook.sinks.tables import save_csv, save_table
from weekbook.sinks.workbooks import write_workbooks
from weekbook.sources.tables import InputTables


def summarize_tables(tables: InputTables, rules: Rules = CURRENT_RULES) -> DataFrame:
    """Compute all summary metrics for each loaded period."""
    return summarize(tables.lines, tables.charges, tables.entries, rules)


def period_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Compute revenue, costs, profit, margin, units sold and ending inventory per store and week.

    Writes ``summary``, and ``periods_lacking_inputs`` for periods missing a payment processing fee
    or starting inventory.
    """
    output_root = resolve_output_dir(spark, output_dir)
    summary_df = summarize_tables(InputTables(spark, data_dir), rules).select(
        *SUMMARY_COLUMNS
    )
    saved_summary_df = save_table(summary_df, f"{output_root}/summary")
    missing_inputs_df = saved_summary_df.where(~inputs.has_required_inputs()).select(
        *PERIOD_KEYS, "payment_processing_fee", "starting_inventory"
    )
    save_table(missing_inputs_df, f"{output_root}/periods_lacking_inputs")
    return cast_decimals_to_double(saved_summary_df)


def period_statement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Build each period's 26 financial, inventory and sales-team statement lines, with warnings.

    Writes ``statement``, partitioned by week.
    """
    statement_df = statement.period_statement(
        summarize_tables(InputTables(spark, data_dir), rules)
    )
    saved_statement_df = save_table(
        statement_df, f"{resolve_output_dir(spark, output_dir)}/statement", by_week=True
    )
    return saved_statement_df.select(
        *PERIOD_KEYS, "line_no", "label", "value", "warning"
    )


def statement_from_saved(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild statement metrics for historical periods from their saved summaries and ledgers.

    Writes ``periods_lacking_summary`` for periods that have a ledger but no summary.
    """
    tables = InputTables(spark, data_dir)
    ledger_periods_df = tables.saved_ledger.select(*PERIOD_KEYS).distinct()
    save_table(
        ledger_periods_df.join(tables.saved_summaries, PERIOD_KEYS, "left_anti"),
        f"{resolve_output_dir(spark, output_dir)}/periods_lacking_summary",
    )
    return cast_decimals_to_double(
        statement.restate_financials(tables.saved_summaries, tables.saved_ledger)
    )


def billing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each period's dates and report name from its bill's file name, or else date cells."""
    tables = InputTables(spark, data_dir)
    return inputs.billing_periods(tables.charges, tables.entries)


def export_statement_text(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Export statements as formatted text that is safe to open in a spreadsheet.

    Writes ``statement_text`` as CSV.
    """
    statement_df = statement.period_statement(
        summarize_tables(InputTables(spark, data_dir), rules)
    )
    path = f"{resolve_output_dir(spark, output_dir)}/statement_text"
    return save_csv(statement.statement_text(statement_df), path)


def export_period_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Export one workbook per period for each store owner, with ledger and statement sheets.

    Writes the workbooks under ``workbooks/store_id=S/period_no=P`` and the manifest
    ``workbook_files``.
    """
    tables = InputTables(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    report_names_df = inputs.billing_periods(tables.charges, tables.entries).select(
        *PERIOD_KEYS, "report_name"
    )
    ledger_df = master_ledger(tables.lines, tables.charges, rules, deal="none")
    ledger_rows_df = ledger_df.select(*PERIOD_KEYS, *ENTRY_COLUMNS)
    with tuned(spark, wide_row_settings(spark)):
        summary_df = checkpoint(
            summarize_tables(tables, rules).where(inputs.has_required_inputs())
        )
        workbooks_df = report_names_df.join(summary_df, PERIOD_KEYS, "left_semi")
        statement_df = statement.period_statement(summary_df)
        manifest_df = write_workbooks(
            workbooks_df, f"{output_root}/workbooks", ledger_rows_df, statement_df
        )
        return save_table(manifest_df, f"{output_root}/workbook_files")


def rule_change_impact(
    spark: SparkSession, data_dir: str, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Compare each period's metrics under the current and legacy rules."""
    tables = InputTables(spark, data_dir)
    comparison_df = compare_rules(
        tables.lines, tables.charges, tables.entries, rules, LEGACY_RULES
    )
    comparison_df = comparison_df.withColumn(
        "other_shipment_cost", F.col("shipment_cost")
    )
    metric_names = ("revenue", "bars_sold", "shipment_cost", "gross_profit")
    legacy_columns = (
        F.col(f"other_{name}").alias(f"legacy_{name}") for name in metric_names
    )
    return cast_decimals_to_double(
        comparison_df.select(*PERIOD_KEYS, *metric_names, *legacy_columns)
    )


def portfolio_rollup(
    spark: SparkSession, data_dir: str, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Roll up weekly metrics to quarter, store and grand totals, recomputing margins per level."""
    summary_df = summarize_tables(InputTables(spark, data_dir), rules)
    return cast_decimals_to_double(consolidation.portfolio_rollup(summary_df))
