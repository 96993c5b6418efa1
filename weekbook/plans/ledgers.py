"""Jobs that build, migrate and reload ledgers."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbook.functions.amounts import cast_decimals_to_double
from weekbook.functions.cells import text
from weekbook.operators import ledger
from weekbook.operators.summary import UNITS_SOLD_COLUMNS, ledger_totals
from weekbook.rules import CURRENT_RULES, PERIOD_KEYS, Rules
from weekbook.session import checkpoint, resolve_output_dir
from weekbook.sinks.tables import StoredTable, save_csv, save_table
from weekbook.sinks.workbooks import assign_workbook_names, write_workbooks
from weekbook.sources.decoding import ORDERS, decode_files
from weekbook.sources.inbox import parse_order_lines, undecoded_files
from weekbook.sources.layouts import ORDER_LINES
from weekbook.sources.tables import InputTables

ORDERS_LEDGER_NAME = "Orders_Log"


def master_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Build the ledger of order lines with warehouse costs, free samples and sales-team send-outs.

    Writes ``ledger``, partitioned by week. Inputs missing a required column are rejected.
    """
    tables = InputTables(spark, data_dir)
    ledger_df = ledger.master_ledger(tables.lines, tables.charges, rules)
    ledger_table = StoredTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/ledger", by_week=True
    )
    return cast_decimals_to_double(
        ledger_table.replace(ledger_df, gathered=True).read()
    )


def orders_only_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Compute pack type, bar count and COGS per order line, before the warehouse bill arrives.

    Writes ``orders_only_ledger`` as CSV. Descriptive text columns are optional in the input.
    """
    text_columns = frozenset(
        name for name, parser in ORDER_LINES.cells.items() if parser is text
    )
    order_lines_df = InputTables(spark, data_dir).typed(
        replace(ORDER_LINES, optional=text_columns)
    )
    ledger_df = ledger.orders_only_ledger(order_lines_df, rules)
    return cast_decimals_to_double(
        save_csv(
            ledger_df, f"{resolve_output_dir(spark, output_dir)}/orders_only_ledger"
        )
    )


def orders_ledger_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    xlsx: bool = False,
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Build an orders-only ledger for each order export in the inbox, allowing missing columns.

    Writes ``export_ledgers`` as CSV or, with ``xlsx``, as a table and one workbook per export
    under ``export_ledger_workbooks``. ``exports_skipped`` lists the missing and unreadable files.
    """
    output_root = resolve_output_dir(spark, output_dir)
    blocks_df = checkpoint(decode_files(InputTables(spark, data_dir).inbox(ORDERS)))
    save_table(undecoded_files(blocks_df), f"{output_root}/exports_skipped")
    order_lines_df = parse_order_lines(blocks_df, headings_required=False)
    ledger_df = ledger.orders_only_ledger(
        order_lines_df, rules, keys=["file_id", "line_id", *PERIOD_KEYS]
    )
    ledger_df = ledger_df.withColumnRenamed("line_id", "record_no")
    if not xlsx:
        return cast_decimals_to_double(
            save_csv(ledger_df, f"{output_root}/export_ledgers")
        )
    saved_ledger_df = save_table(ledger_df, f"{output_root}/export_ledgers")
    exports_df = blocks_df.where(F.col("problem").isNull()).select(
        *PERIOD_KEYS, "file_id"
    )
    manifest_df = write_workbooks(
        assign_workbook_names(exports_df, ORDERS_LEDGER_NAME),
        f"{output_root}/export_ledger_workbooks",
        saved_ledger_df.withColumnRenamed("record_no", "row_no"),
    )
    save_table(manifest_df, f"{output_root}/export_ledger_files")
    return cast_decimals_to_double(saved_ledger_df)


def shipped_only_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a ledger of billed orders and samples only, using the legacy rules.

    Writes ``shipped_only_ledger`` as CSV with the legacy schema.
    """
    tables = InputTables(spark, data_dir)
    ledger_df = ledger.shipped_only_ledger(tables.lines, tables.charges)
    return cast_decimals_to_double(
        save_csv(
            ledger_df, f"{resolve_output_dir(spark, output_dir)}/shipped_only_ledger"
        )
    )


def sample_ledger(
    spark: SparkSession, data_dir: str, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Return shipments without an order, classified as free samples or sales-team stock."""
    return cast_decimals_to_double(
        ledger.project_samples(InputTables(spark, data_dir).charges, rules)
    )


def ledger_without_fanout(
    spark: SparkSession, data_dir: str, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Build the ledger without join fan-out, counting each order line and shipment cost once."""
    tables = InputTables(spark, data_dir)
    return cast_decimals_to_double(
        ledger.ledger_without_fanout(tables.lines, tables.charges, rules)
    )


def upgrade_saved_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate saved legacy and current ledgers to one typed schema without recomputing values.

    Writes ``upgraded_ledger``, partitioned by week.
    """
    ledger_df = ledger.normalize_ledger_schema(
        InputTables(spark, data_dir).saved_ledger
    )
    path = f"{resolve_output_dir(spark, output_dir)}/upgraded_ledger"
    return cast_decimals_to_double(save_table(ledger_df, path, by_week=True))


def summary_from_ledger_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Aggregate period totals from the ledger CSV files alone, so the stages can run separately.

    Writes ``ledger_csv`` and ``ledger_totals_csv``.
    """
    tables = InputTables(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    ledger_df = ledger.master_ledger(tables.lines, tables.charges, rules)
    totals_df = ledger_totals(save_csv(ledger_df, f"{output_root}/ledger_csv")).select(
        *PERIOD_KEYS,
        "ledger_rows",
        "rows_without_cost",
        "revenue",
        "shipping_collected",
        "taxes_collected",
        "cogs",
        "shipment_cost",
        *UNITS_SOLD_COLUMNS.values(),
        "bars_sold",
    )
    return cast_decimals_to_double(
        save_csv(totals_df, f"{output_root}/ledger_totals_csv")
    )
