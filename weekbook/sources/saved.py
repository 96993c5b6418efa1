"""Parse saved ledger and summary CSV files into typed tables, using each file's own headers.

These files are edited by hand, so header matching ignores order, case and surrounding whitespace,
and missing columns are null. Inputs are the blocks from ``decode_files`` with ``SAVED_FORMATS``.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekbook.functions.cells import cell_at, folded, heading_place
from weekbook.rules import PERIOD_KEYS
from weekbook.sources.inbox import first_sheet_rows
from weekbook.sources.layouts import LEDGER_CELL_PARSERS, SAVED_SUMMARIES

LEDGERS, SUMMARIES = "ledger", "summary"
SAVED_FORMATS = {LEDGERS: "csv", SUMMARIES: "csv"}

# Column name to source header mapping for a saved summary.
SUMMARY_HEADERS = {
    "revenue": "Gross_Revenue",
    "shipping_collected": "Shipping_Collected",
    "taxes_collected": "Taxes_Collected",
    "cogs_total": "COGS_Total",
    "shipping_costs_total": "Shipping_Costs_Total",
    "starting_inventory": "Starting_Inventory_Bars",
    "cases_sold": "Cases_Sold_This_Week",
    "boxes_sold": "Boxes_Sold_This_Week",
    "singles_sold": "Bars_Sold_This_Week",
    "bars_sold": "Total_Inventory_Sold_Bars",
    "ending_inventory": "Weekly_Ending_Inventory_Bars",
}


def parse_saved_ledger_rows(blocks: DataFrame) -> DataFrame:
    """Parse the ledger files, including the pack columns of the legacy and current schemas."""
    return _parse_rows(
        blocks,
        LEDGERS,
        {name: name for name in LEDGER_CELL_PARSERS},
        LEDGER_CELL_PARSERS,
    )


def parse_saved_summary_rows(blocks: DataFrame) -> DataFrame:
    """Parse the summary files. ``summary_id`` is the row number within the file."""
    rows = _parse_rows(blocks, SUMMARIES, SUMMARY_HEADERS, SAVED_SUMMARIES.cells)
    return rows.withColumnRenamed("row_no", "summary_id")


def saved_period_statuses(blocks: DataFrame) -> DataFrame:
    """Return the status of each period's ``ledger`` and ``summary`` file.

    The status is ``ok``, ``missing`` or ``unreadable``, or ``empty`` for a summary with no rows.
    """
    has_no_rows = (F.col("rows_before") == 0) & (F.array_size("rows") == 0)
    empty_status = F.when((F.col("folder") == SUMMARIES) & has_no_rows, "empty")
    status = F.coalesce("problem", empty_status, F.lit("ok"))
    return blocks.groupBy(*PERIOD_KEYS).agg(
        *(
            F.coalesce(
                F.max(F.when(F.col("folder") == folder, status)), F.lit("missing")
            ).alias(folder)
            for folder in SAVED_FORMATS
        )
    )


def _parse_rows(
    blocks: DataFrame,
    folder: str,
    headers: Mapping[str, str],
    parsers: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    normalized = blocks.withColumn(
        "headings", F.transform("headings", lambda header: folded(header))
    )
    column_indices = {
        name: heading_place(header.lower()) for name, header in headers.items()
    }
    parsed_cols = (cell_at(name, parser) for name, parser in parsers.items())
    return first_sheet_rows(normalized, folder, column_indices).select(
        *PERIOD_KEYS, "row_no", *parsed_cols
    )
