"""Jobs that load period reports and consolidate them per store."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbook.functions.amounts import cast_decimals_to_double
from weekbook.operators import archive, consolidation, metrics
from weekbook.operators.consolidation import SECTIONS
from weekbook.plans.periods import summarize_tables
from weekbook.rules import CURRENT_RULES, Rules
from weekbook.session import checkpoint, run_concurrently, resolve_output_dir
from weekbook.sinks.tables import save_table
from weekbook.sinks.workbooks import assign_workbook_names, write_workbooks
from weekbook.sources import inbox
from weekbook.sources.decoding import REPORTS, decode_files
from weekbook.sources.tables import Archive, InputTables

COMBINED_REPORT_NAME = "Combined_Period_Report"
LEDGER_PART_NAME = "Combined_Master_Log"

# Deduplicating on order_id alone would drop valid lines from multi-line orders.
LEDGER_DEDUP_KEY = ("order_id", "line_item_quantity", "line_item_price")


def extract_report_metrics(reports: Archive) -> DataFrame:
    """Return one row per report with the metrics extracted from it."""
    return metrics.report_figures(
        checkpoint(archive.select_report_sheets(reports)), reports.rows
    )


def select_report_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each archived report's ledger and statement sheets by name, or else by content."""
    sheet_columns = ("ledger_sheet", "statement_sheet", "financial_sheet")
    return archive.select_report_sheets(InputTables(spark, data_dir).archive).select(
        "report_id",
        "store_id",
        *(
            F.col(f"{column}.sheet_id").alias(f"{column}_id")
            for column in sheet_columns
        ),
        "status",
    )


def report_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived report's date range, label and sequence number within its store."""
    reports_df = archive.select_sheet_by_name(InputTables(spark, data_dir).archive)
    return archive.order_periods(
        reports_df.select(
            "report_id", "store_id", "ledger_label", "period_start", "period_end"
        )
    )


def report_metric_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each archived report's financial sheet into normalized labels and numeric values."""
    report_archive = InputTables(spark, data_dir).archive
    metric_map_df = metrics.financial_metric_map(
        archive.select_report_sheets(report_archive), report_archive.rows
    )
    return cast_decimals_to_double(metric_map_df.where(F.col("metric_key").isNotNull()))


def report_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the seven financial metrics from each archived report by matching label keywords."""
    metrics_df = extract_report_metrics(InputTables(spark, data_dir).archive).where(
        "has_money"
    )
    return cast_decimals_to_double(
        metrics_df.select("report_id", "store_id", *metrics.FINANCIAL_METRICS)
    )


def report_stock_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each archived report's inventory and sales-team metrics, including legacy labels."""
    metrics_df = extract_report_metrics(InputTables(spark, data_dir).archive).where(
        "has_stock"
    )
    return cast_decimals_to_double(
        metrics_df.select("report_id", "store_id", *metrics.INVENTORY_METRICS)
    )


def combined_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_flag: bool = False,
) -> DataFrame:
    """Union the ledger sheets of all archived reports, tagging each row with its period.

    Writes ``combined_ledger`` and ``reports_without_ledger``.
    """
    report_archive = InputTables(spark, data_dir).archive
    output_root = resolve_output_dir(spark, output_dir)
    reports_df = archive.select_sheet_by_name(report_archive)
    ledger_df = archive.union_period_ledgers(reports_df, report_archive.rows, keep_flag)
    missing_ledger_df = reports_df.where(F.col("ledger_sheet").isNull()).select(
        *report_archive.files.columns
    )
    saved_ledger_df, _ = run_concurrently(
        spark,
        partial(save_table, ledger_df, f"{output_root}/combined_ledger"),
        partial(save_table, missing_ledger_df, f"{output_root}/reports_without_ledger"),
    )
    return cast_decimals_to_double(saved_ledger_df)


def combined_ledger_deduped(
    spark: SparkSession, data_dir: str, key: Sequence[str] = LEDGER_DEDUP_KEY
) -> DataFrame:
    """Keep the combined ledger's first row per ``key`` so that duplicate reports count once."""
    report_archive = InputTables(spark, data_dir).archive
    ledger_df = archive.union_period_ledgers(
        archive.select_sheet_by_name(report_archive), report_archive.rows
    )
    return cast_decimals_to_double(archive.dedupe_keep_first(ledger_df, key))


def combined_financials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each store's financial metrics across its archived reports.

    Writes ``combined_financials``.
    """
    financials_df = consolidation.rollup_financials(_load_store_totals(spark, data_dir))
    return cast_decimals_to_double(
        save_table(
            financials_df,
            f"{resolve_output_dir(spark, output_dir)}/combined_financials",
        )
    )


def combined_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Roll up starting inventory, units sold and ending inventory per store from archived reports.

    Writes ``combined_inventory``.
    """
    inventory_df = consolidation.rollup_inventory(_load_store_totals(spark, data_dir))
    return save_table(
        inventory_df, f"{resolve_output_dir(spark, output_dir)}/combined_inventory"
    )


def combined_pos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each store's latest sales-team and warehouse inventory and total single bars sold.

    Writes ``combined_pos``.
    """
    snapshot_df = consolidation.latest_pos_snapshot(_load_store_totals(spark, data_dir))
    return save_table(
        snapshot_df, f"{resolve_output_dir(spark, output_dir)}/combined_pos"
    )


def combined_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sections: Sequence[str] = SECTIONS,
) -> DataFrame:
    """Consolidate each store's archived ledgers, financials, inventory and sales-team stock.

    Writes ``combined_ledger``, ``combined_statement`` and ``skipped_reports``. Raises
    ``ValueError`` if the archive is empty.
    """
    report_archive = InputTables(spark, data_dir).archive
    if report_archive.files.isEmpty():
        raise ValueError("there are no reports to consolidate")
    _, statement_df = consolidate(
        report_archive, resolve_output_dir(spark, output_dir), sections
    )
    return _select_section_lines(statement_df)


def combined_report_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sections: Sequence[str] = SECTIONS,
    key: Sequence[str] = (),
) -> DataFrame:
    """Consolidate reports directly from inbox workbooks, skipping unreadable files.

    Writes ``combined_ledger``, ``combined_statement`` and ``skipped_reports``. If ``key`` is given,
    the ledger is deduplicated to the first row per store and key.
    """
    files_df = InputTables(spark, data_dir).inbox(REPORTS)
    _, statement_df = consolidate_workbooks(
        files_df, resolve_output_dir(spark, output_dir), sections, key
    )
    return _select_section_lines(statement_df)


def combined_ledger_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key: Sequence[str] = LEDGER_DEDUP_KEY,
) -> DataFrame:
    """Union the ledger sheets of inbox workbooks, keeping the first row per ``key``.

    An empty ``key`` disables deduplication. Writes ``workbook_ledger``, and
    ``workbooks_without_ledger`` with the reason each excluded file was skipped.
    """
    output_root = resolve_output_dir(spark, output_dir)
    report_archive, rejected_df = _decode_workbooks(
        InputTables(spark, data_dir).inbox(REPORTS)
    )
    reports_df = archive.select_sheet_by_name(report_archive)
    ledger_df = archive.union_period_ledgers(reports_df, report_archive.rows)
    ledger_df = (
        archive.dedupe_keep_first(ledger_df, key)
        if key
        else ledger_df.withColumn("copies", F.expr("1L"))
    )
    missing_ledger_df = reports_df.where(F.col("ledger_sheet").isNull()).select(
        *report_archive.files.columns, F.lit("no_ledger_sheet").alias("reason")
    )

    def rename_and_save(df: DataFrame, table_name: str) -> DataFrame:
        renamed_df = df.withColumnsRenamed({"report_id": "file_id", "row_id": "row_no"})
        return save_table(renamed_df, f"{output_root}/{table_name}")

    saved_ledger_df, _ = run_concurrently(
        spark,
        partial(rename_and_save, ledger_df, "workbook_ledger"),
        partial(
            rename_and_save,
            rejected_df.unionByName(missing_ledger_df),
            "workbooks_without_ledger",
        ),
    )
    return cast_decimals_to_double(saved_ledger_df)


def combined_report_from_statements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sections: Sequence[str] = SECTIONS,
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Consolidate the statements of the loaded periods per store, without label matching.

    Writes ``combined_statement``.
    """
    summary_df = summarize_tables(InputTables(spark, data_dir), rules)
    store_totals_df = consolidation.aggregate_store_totals(
        consolidation.statements_to_report_metrics(summary_df)
    )
    statement_df = consolidation.combined_statement(store_totals_df, sections)
    return _select_section_lines(
        save_table(
            statement_df, f"{resolve_output_dir(spark, output_dir)}/combined_statement"
        )
    )


def export_combined_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sections: Sequence[str] = SECTIONS,
) -> DataFrame:
    """Export one consolidated statement workbook per store and one ledger workbook per report.

    A store's history is unbounded, so its ledger is split by report. Writes the same tables as
    ``combined_report``, the workbooks under ``combined_workbooks/store_id=S`` and
    ``.../report_id=R``, and the manifest ``combined_workbook_files``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    ledger_df, statement_df = consolidate(
        InputTables(spark, data_dir).archive, output_root, sections
    )
    workbook_dir = f"{output_root}/combined_workbooks"
    store_workbooks_df = assign_workbook_names(
        statement_df.select("store_id"), COMBINED_REPORT_NAME
    )
    report_workbooks_df = assign_workbook_names(
        ledger_df.select("store_id", "report_id"), LEDGER_PART_NAME
    )
    ledger_manifest_df = write_workbooks(
        report_workbooks_df,
        workbook_dir,
        ledger_df.withColumnRenamed("row_id", "row_no"),
    )
    statement_manifest_df = write_workbooks(
        store_workbooks_df, workbook_dir, statement=statement_df
    )
    manifest_df = ledger_manifest_df.unionByName(
        statement_manifest_df, allowMissingColumns=True
    )
    return save_table(manifest_df, f"{output_root}/combined_workbook_files")


def store_lifetime_financials(
    spark: SparkSession, data_dir: str, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Return one profit statement per store across its archived reports and loaded periods."""
    tables = InputTables(spark, data_dir)
    metrics_df = extract_report_metrics(tables.archive)
    summary_df = summarize_tables(tables, rules)
    return cast_decimals_to_double(
        consolidation.lifetime_financials(metrics_df, summary_df)
    )


def consolidate(
    report_archive: Archive,
    output_root: str,
    sections: Sequence[str] = SECTIONS,
    key: Sequence[str] = (),
    rejected_df: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write and return the combined ledger and statement for the reports in ``report_archive``.

    Partly or wholly unusable reports are written to ``skipped_reports``, along with those in
    ``rejected_df``. If ``key`` is given, the ledger is deduplicated to the first row per store
    and key.
    """
    reports_df = checkpoint(archive.select_report_sheets(report_archive))
    store_totals_df = consolidation.aggregate_store_totals(
        metrics.report_figures(reports_df, report_archive.rows)
    )
    skipped_df = archive.skipped_reports(reports_df)
    unioned_df = archive.union_period_ledgers(reports_df, report_archive.rows)
    output_tables = {
        "combined_ledger": (
            archive.dedupe_keep_first(unioned_df, key) if key else unioned_df
        ),
        "combined_statement": consolidation.combined_statement(
            store_totals_df, sections
        ),
        "skipped_reports": (
            skipped_df if rejected_df is None else skipped_df.unionByName(rejected_df)
        ),
    }
    ledger_df, statement_df, _ = run_concurrently(
        reports_df.sparkSession,
        *(
            partial(save_table, df, f"{output_root}/{name}")
            for name, df in output_tables.items()
        ),
    )
    return ledger_df, statement_df


def consolidate_workbooks(
    files_df: DataFrame,
    output_root: str,
    sections: Sequence[str] = SECTIONS,
    key: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Decode raw workbook files and pass them to :func:`consolidate`."""
    report_archive, rejected_df = _decode_workbooks(files_df)
    return consolidate(report_archive, output_root, sections, key, rejected_df)


def _decode_workbooks(files_df: DataFrame) -> tuple[Archive, DataFrame]:
    """Return an archive of the valid workbooks, and the rejected files with their reasons."""
    blocks_df = checkpoint(decode_files(files_df))
    statuses_df = checkpoint(inbox.validate_files(blocks_df))
    rejected_df = inbox.rejected_files(statuses_df).select(
        F.col("file_id").alias("report_id"), "store_id", "file_name", "reason"
    )
    return (
        inbox.blocks_to_archive(inbox.filter_valid_blocks(blocks_df, statuses_df)),
        rejected_df,
    )


def _load_store_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return consolidation.aggregate_store_totals(
        extract_report_metrics(InputTables(spark, data_dir).archive)
    )


def _select_section_lines(statement_df: DataFrame) -> DataFrame:
    return statement_df.select(
        "store_id",
        "section",
        F.col("section_line_no").alias("line_no"),
        "metric",
        "value",
        F.col("warning").isNotNull().alias("warned"),
    )
