"""Jobs that process a single store's files directly by path, without requiring input tables."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbook.functions.amounts import cast_decimals_to_double
from weekbook.operators.consolidation import SECTIONS
from weekbook.operators.ledger import (
    ENTRY_COLUMNS,
    normalize_ledger_schema,
    master_ledger,
    orders_only_ledger,
    shipped_only_ledger,
)
from weekbook.operators.skew import filter_by_keys
from weekbook.operators.summary import SUMMARY_COLUMNS, summarize_billed_ledger
from weekbook.plans.consolidation import COMBINED_REPORT_NAME, consolidate_workbooks
from weekbook.plans.publishing import PublishedReports, publish_delivered_reports
from weekbook.plans.reloading import build_statements_from_saved_files
from weekbook.rules import CURRENT_RULES, PERIOD_KEYS, Rules
from weekbook.session import checkpoint, resolve_output_dir
from weekbook.sinks.tables import StoredTable, save_table
from weekbook.sinks.workbooks import assign_workbook_names, write_workbooks
from weekbook.sources import inbox
from weekbook.sources.decoding import (
    BILLING,
    INBOX_FORMATS,
    ORDERS,
    REPORTS,
    decode_files,
)
from weekbook.sources.files import InputFile, read_files
from weekbook.sources.layouts import PERIOD_INPUTS
from weekbook.sources.saved import (
    LEDGERS,
    SAVED_FORMATS,
    SUMMARIES,
    parse_saved_ledger_rows,
)


def report_from_files(
    spark: SparkSession,
    orders_file: str,
    bill_file: str,
    *,
    starting_inventory: int,
    payment_processing_fee: Decimal,
    pos_bars: int = 0,
    tot_pos_bars: int = 0,
    store_id: int = 1,
    period_no: int = 1,
    output_dir: str | None = None,
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Build one period's report from an order export, a warehouse bill and the owner's inputs.

    Writes the tables under ``reports`` and the workbook under ``workbooks``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    period_key = (store_id, period_no)
    files_df = read_files(
        spark,
        [
            InputFile(ORDERS, orders_file, *period_key),
            InputFile(BILLING, bill_file, *period_key),
        ],
    )
    input_values = (starting_inventory, payment_processing_fee, pos_bars, tot_pos_bars)
    period_inputs_df = _build_period_inputs(spark, period_key, bill_file, input_values)

    reports = PublishedReports(spark, f"{output_root}/reports")
    publish_result_df = publish_delivered_reports(
        files_df, period_inputs_df, reports, rules
    )
    ledger_df, statement_df = (
        filter_by_keys(table.read(), period_inputs_df, PERIOD_KEYS)
        for table in (reports.ledger, reports.statement)
    )
    workbooks_df = statement_df.select(*PERIOD_KEYS, "report_name").distinct()
    ledger_rows_df = ledger_df.select(*PERIOD_KEYS, *ENTRY_COLUMNS)
    manifest_df = write_workbooks(
        workbooks_df, f"{output_root}/workbooks", ledger_rows_df, statement_df
    )
    StoredTable(spark, f"{output_root}/workbook_files", PERIOD_KEYS).upsert(manifest_df)
    return publish_result_df


def ledger_from_files(
    spark: SparkSession,
    orders_file: str,
    bill_file: str | None = None,
    shipped_only: bool = False,
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Build the ledger for an order export, including warehouse costs if a bill is given.

    ``shipped_only`` selects the legacy ledger and requires a bill. Raises ``ValueError`` if a file
    cannot be loaded. Without a bill, all export columns are optional.
    """
    if shipped_only and not bill_file:
        raise ValueError("the shipped-only ledger needs a bill")
    bill_files = [InputFile(BILLING, bill_file)] if bill_file else []
    blocks_df = _load_validated_blocks(
        spark,
        [InputFile(ORDERS, orders_file), *bill_files],
        headings_required=bool(bill_files),
    )
    order_lines_df = inbox.parse_order_lines(
        blocks_df, headings_required=bool(bill_files)
    )
    charges_df = inbox.parse_bill_charges(blocks_df)
    if shipped_only:
        ledger_df = shipped_only_ledger(order_lines_df, charges_df)
    elif bill_file:
        ledger_df = master_ledger(order_lines_df, charges_df, rules)
    else:
        ledger_df = orders_only_ledger(order_lines_df, rules)
    return cast_decimals_to_double(ledger_df.drop(*PERIOD_KEYS))


def summary_from_files(
    spark: SparkSession,
    ledger_file: str,
    bill_file: str,
    *,
    starting_inventory: int,
    payment_processing_fee: Decimal,
) -> DataFrame:
    """Summarize one period from its warehouse bill and ledger CSV (legacy or current schema)."""
    blocks_df = _load_validated_blocks(
        spark, [InputFile(LEDGERS, ledger_file), InputFile(BILLING, bill_file)]
    )
    input_values = (starting_inventory, payment_processing_fee, 0, 0)
    summary_df = summarize_billed_ledger(
        normalize_ledger_schema(parse_saved_ledger_rows(blocks_df)),
        inbox.parse_bill_charges(blocks_df),
        _build_period_inputs(spark, (1, 1), bill_file, input_values),
    )
    return cast_decimals_to_double(
        summary_df.select(*SUMMARY_COLUMNS).drop(*PERIOD_KEYS)
    )


def report_from_saved_files(
    spark: SparkSession,
    *,
    periods: Sequence[str],
    ledger_files: Sequence[str],
    summary_files: Sequence[str],
    pos_bars: int = 0,
    tot_pos_bars: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Build as-saved and recomputed statements from saved ledger and summary CSV files.

    Each item in ``periods`` has the format ``STORE:WEEK`` and is matched by position to
    ``ledger_files`` and ``summary_files``. Periods with a missing or unreadable file are reported
    and skipped. Writes ``reloaded``.
    """
    files = [
        InputFile(kind, path, *map(int, period.split(":")))
        for period, *paths in zip(periods, ledger_files, summary_files, strict=True)
        for kind, path in zip((LEDGERS, SUMMARIES), paths)
    ]
    output_root = resolve_output_dir(spark, output_dir)
    return build_statements_from_saved_files(
        read_files(spark, files), output_root, pos_bars, tot_pos_bars
    )


def combine_files(
    spark: SparkSession,
    report_files: Sequence[str],
    *,
    store_id: int = 1,
    output_dir: str | None = None,
    sections: Sequence[str] = SECTIONS,
    key: Sequence[str] = (),
) -> DataFrame:
    """Consolidate one store's report workbooks, skipping missing and unreadable files.

    Writes the same tables as ``combined_report``, and one workbook under ``combined_workbooks``
    with empty sheets omitted. If ``key`` is given, the ledger is deduplicated to the first row
    per key.
    """
    if not report_files:
        raise ValueError("there are no reports to consolidate")
    output_root = resolve_output_dir(spark, output_dir)
    files_df = read_files(
        spark, [InputFile(REPORTS, path, store_id) for path in report_files]
    )
    ledger_df, statement_df = consolidate_workbooks(
        files_df, output_root, sections, key
    )
    store_ids_df = ledger_df.select("store_id").union(statement_df.select("store_id"))
    ledger_rows_df = ledger_df.withColumn(
        "row_no", F.struct("report_id", "row_id")
    ).drop("report_id", "row_id")
    workbooks_df = assign_workbook_names(store_ids_df, COMBINED_REPORT_NAME)
    manifest_df = write_workbooks(
        workbooks_df, f"{output_root}/combined_workbooks", ledger_rows_df, statement_df
    )
    save_table(manifest_df, f"{output_root}/combined_workbook_files")
    return statement_df.orderBy("line_no").select(
        "section", "label", "value", "warning"
    )


def _load_validated_blocks(
    spark: SparkSession, files: Sequence[InputFile], headings_required: bool = True
) -> DataFrame:
    """Decode files into blocks, raising ``ValueError`` if any file is rejected."""
    blocks_df = checkpoint(
        decode_files(read_files(spark, files), INBOX_FORMATS | SAVED_FORMATS)
    )
    rejected_df = inbox.rejected_files(inbox.validate_files(blocks_df))
    if rejected_file := (
        rejected_df if headings_required else inbox.undecoded_files(blocks_df)
    ).first():
        raise ValueError(
            f"cannot load {rejected_file.file_name}: {rejected_file.reason}"
        )
    return blocks_df


def _build_period_inputs(
    spark: SparkSession,
    period_key: tuple[int, int],
    bill_file: str,
    input_values: Sequence,
) -> DataFrame:
    row = (1, *period_key, str(bill_file), *map(str, input_values))
    return PERIOD_INPUTS.typed(spark.createDataFrame([row], PERIOD_INPUTS.schema))
