"""Validate and parse inbox files into typed tables, from the blocks output by ``decode_files``.

Each block includes its own headers, so column indices are resolved once per block without a join.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekbook.functions import reusable
from weekbook.functions.cells import cell_at, heading_place, text
from weekbook.functions.sheets import (
    MAX_SCANNED_ROWS,
    has_metric_header,
    is_revenue_line,
    has_ledger_name,
    has_statement_name,
)
from weekbook.sources.decoding import BILLING, FILE_COLUMNS, ORDERS, REPORTS
from weekbook.sources.layouts import ORDER_LINES, WAREHOUSE_CHARGES, TableSchema
from weekbook.sources.tables import Archive

# Column name to source header mappings for the storefront order export and the warehouse bill.
ORDER_HEADERS = {
    "order_name": "Name",
    "email": "Email",
    "paid_at": "Paid at",
    "order_source": "Source",
    "lineitem_quantity": "Lineitem quantity",
    "lineitem_price": "Lineitem price",
    "subtotal": "Subtotal",
    "discount_amount": "Discount Amount",
    "shipping": "Shipping",
    "taxes": "Taxes",
    "total": "Total",
    "notes": "Notes",
}
BILL_HEADERS = {
    "charge_type": "Type",
    "store_order_number": "Store Order Number",
    "order_code": "Order Code",
    "order_date": "Order Date",
    "actual_shipment_date": "Actual Shipment Date",
    "total_quantity": "Total Quantity",
    "total_price": "Total Price",
    "custom_discount": "Custom Discount",
    "total_tax": "Total Tax",
    "handling_fee": "Handling Fee",
    "total_shipping_cost": "Total Shipping Cost",
    "packaging": "Packaging",
    "ltl_freight": "LTL Freight",
    "label_fee": "Label Fee",
    "receiving_fee": "Receiving",
    "returns_fee": "Returns",
    "storage_fee": "Storage",
}


def validate_files(blocks: DataFrame) -> DataFrame:
    """Return one row per file with its ``status``: ``ok`` or the rejection reason."""
    is_usable_sheet = (
        has_ledger_name()
        | has_statement_name()
        | has_metric_header()
        | F.exists(F.slice("rows", 1, MAX_SCANNED_ROWS), is_revenue_line)
    )
    no_usable_sheet = (F.col("folder") == REPORTS) & (F.count_if(is_usable_sheet) == 0)
    status = F.coalesce(
        F.max(_block_error()), F.when(no_usable_sheet, "no_sheet").otherwise("ok")
    )
    return (
        blocks.where(F.col("problem").isNotNull() | _is_first_block())
        .groupBy(*FILE_COLUMNS)
        .agg(status.alias("status"))
    )


def rejected_files(statuses: DataFrame) -> DataFrame:
    """Return the files that failed validation, with the ``reason``."""
    return statuses.where(F.col("status") != "ok").withColumnRenamed("status", "reason")


def undecoded_files(blocks: DataFrame) -> DataFrame:
    """Return the files that could not be decoded, with the ``reason``."""
    files = blocks.select(*FILE_COLUMNS, F.col("problem").alias("reason"))
    return files.where(F.col("reason").isNotNull())


def parse_order_lines(blocks: DataFrame, headings_required: bool = True) -> DataFrame:
    """Parse valid order exports into typed lines. ``line_id`` is the 1-based position in the file.

    If ``headings_required`` is false, missing columns are read as null instead of excluding the file.
    """
    valid_blocks = (
        blocks.where(_block_error().isNull()) if headings_required else blocks
    )
    records = first_sheet_rows(valid_blocks, ORDERS, _header_indices(ORDER_HEADERS))
    return records.select(
        "file_id",
        (F.col("row_no") - 1).alias("line_id"),
        "store_id",
        "period_no",
        *_typed_cells(ORDER_LINES),
    )


def parse_bill_charges(blocks: DataFrame) -> DataFrame:
    """Parse valid bills into typed charges. ``charge_id`` is the row number in the sheet.

    ``date_cells`` holds the row's values from every column whose header contains "date".
    """
    column_indices = _header_indices(BILL_HEADERS) | {
        "description": F.get(_header_indices_containing("description"), 0),
        "dates": _header_indices_containing("date"),
    }
    is_non_empty = F.exists("cells", lambda cell: text(cell).isNotNull())
    return (
        first_sheet_rows(blocks.where(_block_error().isNull()), BILLING, column_indices)
        .where(is_non_empty)
        .select(
            "file_id",
            F.col("row_no").alias("charge_id"),
            "store_id",
            "period_no",
            cell_at("charge_type", text),
            *_typed_cells(WAREHOUSE_CHARGES),
            F.transform("dates", lambda index: F.get("cells", index)).alias(
                "date_cells"
            ),
        )
    )


def first_sheet_rows(
    blocks: DataFrame, folder: str, column_indices: Mapping[str, Column]
) -> DataFrame:
    """Explode the first sheet of each file in ``folder`` into rows, adding ``column_indices``."""
    return (
        blocks.where((F.col("folder") == folder) & (F.col("sheet_no") == 1))
        .withColumns(dict(column_indices))
        .select(
            "file_id",
            "store_id",
            "period_no",
            *column_indices,
            F.inline(_numbered_rows()),
        )
    )


def filter_valid_blocks(blocks: DataFrame, statuses: DataFrame) -> DataFrame:
    """Drop the blocks that belong to rejected files."""
    return blocks.join(rejected_files(statuses), "file_id", "left_anti")


def explode_workbook_cells(blocks: DataFrame) -> DataFrame:
    """Return one row per non-missing cell, including headers, with its row and column number."""
    header_row = F.struct(
        F.lit(1).cast("bigint").alias("row_no"), F.col("headings").alias("cells")
    )
    rows = F.when(_is_first_block(), F.array_prepend(_numbered_rows(), header_row))
    return (
        blocks.select("*", F.inline(rows.otherwise(_numbered_rows())))
        .select("*", F.posexplode("cells").alias("place", "cell"))
        .where(text(F.col("cell")).isNotNull())
        .select(
            "file_id",
            "sheet_no",
            "row_no",
            (F.col("place") + 1).alias("column_no"),
            "store_id",
            "sheet_name",
            "cell",
        )
    )


def blocks_to_archive(blocks: DataFrame) -> Archive:
    """Convert report workbook blocks to an ``Archive``, using ``file_id`` as ``report_id``."""
    keyed_blocks = blocks.withColumns(
        {"report_id": F.col("file_id"), "sheet_id": F.struct("file_id", "sheet_no")}
    )
    sheets = keyed_blocks.where(_is_first_block())
    return Archive(
        sheets.where(F.col("sheet_no") == 1).select(
            "report_id", "store_id", "file_name"
        ),
        sheets.select("sheet_id", "report_id", "sheet_name", "headings"),
        keyed_blocks.select("sheet_id", F.inline(_numbered_rows())).withColumnRenamed(
            "row_no", "row_id"
        ),
    )


@reusable
def _block_error() -> Column:
    """Return a block's error code (decode failure or missing column), or null if it is valid."""

    def is_missing_headers(
        folder: str, headers: Mapping[str, str], table: TableSchema
    ) -> Column:
        required = [
            header for name, header in headers.items() if name not in table.optional
        ]
        missing = F.array_except(F.lit(required), "headings")
        return (
            (F.col("folder") == folder)
            & (F.col("sheet_no") == 1)
            & (F.array_size(missing) > 0)
        )

    has_missing_column = is_missing_headers(
        ORDERS, ORDER_HEADERS, ORDER_LINES
    ) | is_missing_headers(BILLING, BILL_HEADERS, WAREHOUSE_CHARGES)
    return F.coalesce("problem", F.when(has_missing_column, "missing_column"))


def _typed_cells(table: TableSchema) -> list[Column]:
    return [cell_at(name, parser) for name, parser in table.cells.items()]


def _header_indices(headers: Mapping[str, str]) -> dict[str, Column]:
    return {name: heading_place(header) for name, header in headers.items()}


def _header_indices_containing(keyword: str) -> Column:
    return F.array_compact(
        F.transform(
            "headings", lambda header, i: F.when(F.lower(header).contains(keyword), i)
        )
    )


def _numbered_rows() -> Column:
    """Pair each row of a block with its row number in the sheet, where the header is row 1."""
    first_row_no = F.col("rows_before") + 2
    return F.transform(
        "rows",
        lambda cells, i: F.struct(
            (first_row_no + i).alias("row_no"), cells.alias("cells")
        ),
    )


def _is_first_block() -> Column:
    return F.col("rows_before") == 0
