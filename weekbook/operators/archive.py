"""Sheet selection, period coverage and ledger extraction for archived report workbooks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekbook.functions.cells import cell_at, folded, heading_place
from weekbook.functions.dates import parse_report_period, format_period_label
from weekbook.functions.sheets import (
    MAX_SCANNED_ROWS,
    has_metric_header,
    is_revenue_line,
    has_ledger_name,
    has_statement_name,
)
from weekbook.operators.ledger import (
    ENTRY_COLUMNS,
    EXCLUDE_FLAG_COLUMN,
    normalize_ledger_schema,
)
from weekbook.operators.skew import (
    BLOCK_COLUMN,
    add_preceding_max,
    filter_by_keys,
    add_running_sum,
)
from weekbook.sources.layouts import LEDGER_CELL_PARSERS
from weekbook.sources.tables import Archive

# Report ids are unique, so a block of ids holds at most 2^16 reports.
_ID_BLOCK_BITS = 16


def select_sheet_by_name(archive: Archive) -> DataFrame:
    """Return each report with its ledger sheet, statement sheet and dates. Reads no sheet rows."""
    return _join_report_metadata(archive.files, archive.sheets)


def select_report_sheets(archive: Archive) -> DataFrame:
    """Return each report with its selected sheets, its dates and a ``status``.

    Financial metrics come from ``financial_sheet``: the statement sheet, falling back to the first
    sheet with a metric header or a revenue line. Rows are only scanned for reports without a
    statement sheet.
    """
    reports_with_statement = archive.sheets.where(has_statement_name()).select(
        "report_id"
    )
    candidates = archive.sheets.join(reports_with_statement, "report_id", "left_anti")
    flagged_rows = archive.rows.select(
        "sheet_id", "row_id", is_revenue_line("cells").alias("found")
    )
    # Spark also applies this limit before the shuffle, so a large sheet shuffles few rows.
    row_number = F.row_number().over(Window.partitionBy("sheet_id").orderBy("row_id"))
    sheet_flags = (
        filter_by_keys(flagged_rows, candidates, ["sheet_id"])
        .withColumn("depth", row_number)
        .where(F.col("depth") <= MAX_SCANNED_ROWS)
        .groupBy("sheet_id")
        .agg(F.bool_or("found").alias("has_revenue_line"))
    )
    reports = _join_report_metadata(
        archive.files,
        archive.sheets.join(sheet_flags, "sheet_id", "left"),
        _first_matching_sheet(has_metric_header() | F.col("has_revenue_line")).alias(
            "lookalike"
        ),
    )
    financial_sheet = F.coalesce("statement_sheet", "lookalike")
    status = (
        F.when(F.col("sheets").isNull(), "unreadable")
        .when(F.col("ledger_sheet").isNull() & financial_sheet.isNull(), "no_sheet")
        .otherwise("ok")
    )
    return reports.withColumns(
        {"financial_sheet": financial_sheet, "status": status}
    ).drop("lookalike")


def skipped_reports(reports: DataFrame) -> DataFrame:
    """Return the reports excluded from at least one part of a consolidation, with the reason."""
    reason = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col("ledger_sheet").isNull(), "no_ledger_sheet")
        .when(F.col("financial_sheet").isNull(), "no_financial_sheet")
        .when(~has_inventory_metrics(), "no_stock_figures")
    )
    with_reason = reports.select(
        "report_id", "store_id", "file_name", reason.alias("reason")
    )
    return with_reason.where(F.col("reason").isNotNull())


def has_inventory_metrics() -> Column:
    """Return whether the statement sheet has at least two columns (label and value). Never null."""
    return (F.array_size("statement_sheet.headings") >= 2).eqNullSafe(True)


def report_order() -> Column:
    """Return the sort key for a store's reports: start date with nulls last, then report id."""
    return _period_start_sort_key(F.col("report_id"))


def with_order_blocks(reports: DataFrame) -> DataFrame:
    """Add a block key that follows :func:`report_order`, to spread a store's reports over tasks."""
    return reports.withColumn(
        BLOCK_COLUMN, _period_start_sort_key(F.shiftright("report_id", _ID_BLOCK_BITS))
    )


def order_periods(reports: DataFrame) -> DataFrame:
    """Add each report's 1-based ``position`` within its store."""
    numbered = add_running_sum(
        with_order_blocks(reports), ["store_id"], ["report_id"], F.lit(1)
    )
    return numbered.select(
        *reports.columns, F.col("running").cast("int").alias("position")
    )


def find_period_gaps(reports: DataFrame) -> DataFrame:
    """Compute each dated report's gap or overlap in days with the store's earlier reports."""
    dated_reports = with_order_blocks(
        reports.where(F.col("period_start") <= F.col("period_end"))
    )
    gap = F.datediff("period_start", "earlier") - 1
    status = F.when(gap == 0, "adjacent").when(gap > 0, "gap").when(gap < 0, "overlap")
    return add_preceding_max(
        dated_reports, ["store_id"], ["report_id"], F.col("period_end")
    ).select(
        "report_id",
        "store_id",
        "period_start",
        "period_end",
        F.col("earlier").alias("covered_until"),
        gap.alias("gap_days"),
        status.otherwise("first").alias("status"),
    )


def union_period_ledgers(
    reports: DataFrame, rows: DataFrame, keep_exclude_flag: bool = False
) -> DataFrame:
    """Union the rows of all reports' ledger sheets, aligned by header and tagged with their period.

    The exclusion flag is dropped unless ``keep_exclude_flag`` is set. Without it, re-aggregating
    the combined ledger would count send-outs as sold.
    """
    headers = F.transform("ledger_sheet.headings", lambda header: folded(header))
    column_indexes = (heading_place(name).alias(name) for name in LEDGER_CELL_PARSERS)
    sheets = reports.withColumn("headings", headers).select(
        "store_id",
        "report_id",
        F.col("ledger_label").alias("source_period_report"),
        "ledger_sheet.sheet_id",
        *column_indexes,
    )
    lineage_columns = ["store_id", "report_id", "row_id", "source_period_report"]
    cells = (cell_at(name, parser) for name, parser in LEDGER_CELL_PARSERS.items())
    combined_ledger = normalize_ledger_schema(
        rows.join(sheets, "sheet_id").select(*lineage_columns, *cells)
    )
    return combined_ledger.select(
        *lineage_columns,
        *(c for c in ENTRY_COLUMNS if keep_exclude_flag or c != EXCLUDE_FLAG_COLUMN),
    )


def dedupe_keep_first(
    combined_ledger: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Keep the first row per store and ``key_columns``, with the group's size as ``copies``."""
    first_row = F.min_by(
        F.struct(*combined_ledger.columns), F.struct("report_id", "row_id")
    )
    return (
        combined_ledger.groupBy("store_id", *key_columns)
        .agg(first_row.alias("first"), F.count("*").alias("copies"))
        .select("first.*", "copies")
    )


def _join_report_metadata(
    files: DataFrame, sheets: DataFrame, *extra_aggs: Column
) -> DataFrame:
    selected_sheets = sheets.groupBy("report_id").agg(
        F.count("*").alias("sheets"),
        _first_matching_sheet(has_ledger_name()).alias("ledger_sheet"),
        _first_matching_sheet(has_statement_name()).alias("statement_sheet"),
        *extra_aggs,
    )
    file_name = F.col("file_name")
    ledger_period = parse_report_period(F.col("ledger_sheet.sheet_name"), file_name)
    start, end = parse_report_period(F.col("statement_sheet.sheet_name"), file_name)
    return files.join(selected_sheets, "report_id", "left").withColumns(
        {
            "ledger_label": F.coalesce(format_period_label(*ledger_period), file_name),
            "period_start": start,
            "period_end": end,
        }
    )


def _first_matching_sheet(condition: Column) -> Column:
    return F.min_by(
        F.struct("sheet_id", "sheet_name", "headings"),
        F.when(condition, F.col("sheet_id")),
    )


def _period_start_sort_key(tiebreaker: Column) -> Column:
    is_undated = F.col("period_start").isNull()
    return F.struct(
        is_undated.alias("undated"), "period_start", tiebreaker.alias("tie_break")
    )
