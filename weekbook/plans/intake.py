"""Jobs that validate and ingest inbox files."""

from pyspark.sql import DataFrame, SparkSession

from weekbook.functions.amounts import cast_decimals_to_double
from weekbook.functions.sheets import MAX_SCANNED_ROWS
from weekbook.session import checkpoint, resolve_output_dir
from weekbook.sinks.tables import save_table
from weekbook.sources import inbox
from weekbook.sources.decoding import BILLING, ORDERS, REPORTS, decode_files
from weekbook.sources.tables import InputTables


def validate_inbox(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each inbox file's validation status and rejection reason, if any.

    Writes the rejected files to ``quarantine``.
    """
    header_blocks_df = decode_files(
        InputTables(spark, data_dir).inbox(), top_rows=MAX_SCANNED_ROWS
    )
    statuses_df = checkpoint(inbox.validate_files(header_blocks_df))
    save_table(
        inbox.rejected_files(statuses_df),
        f"{resolve_output_dir(spark, output_dir)}/quarantine",
    )
    return statuses_df.drop("file_name")


def scan_order_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all valid order exports into one typed DataFrame, regardless of column order."""
    order_lines_df = inbox.parse_order_lines(
        decode_files(InputTables(spark, data_dir).inbox(ORDERS))
    )
    return cast_decimals_to_double(
        order_lines_df.withColumnRenamed("line_id", "record_no")
    )


def scan_billing_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the charges from all valid warehouse bills into one typed DataFrame."""
    charges_df = inbox.parse_bill_charges(
        decode_files(InputTables(spark, data_dir).inbox(BILLING))
    )
    return cast_decimals_to_double(
        charges_df.withColumnRenamed("charge_id", "row_no").drop("date_cells")
    )


def scan_report_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract all cells from valid report workbooks so downstream jobs need not reopen them.

    Writes ``report_cells``.
    """
    blocks_df = checkpoint(decode_files(InputTables(spark, data_dir).inbox(REPORTS)))
    cells_df = inbox.explode_workbook_cells(
        inbox.filter_valid_blocks(blocks_df, inbox.validate_files(blocks_df))
    )
    return save_table(cells_df, f"{resolve_output_dir(spark, output_dir)}/report_cells")
