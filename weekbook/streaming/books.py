"""Streaming jobs that incrementally update the ledger, summaries and consolidated totals.

Each job reruns the batch operator on only the orders, periods or stores affected by new rows, so
its result matches the batch job's by construction.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbook.functions.amounts import cast_decimals_to_double
from weekbook.functions.charges import is_shipment
from weekbook.operators.consolidation import has_section_data, aggregate_store_totals
from weekbook.operators.inputs import INPUT_METRICS
from weekbook.operators.ledger import LEDGER_COLUMNS, master_ledger
from weekbook.operators.summary import (
    SUMMARY_COLUMNS,
    build_activity_rows,
    aggregate_activity_totals,
    join_period_inputs,
    aggregate_by_order,
)
from weekbook.plans.consolidation import extract_report_metrics
from weekbook.rules import CURRENT_RULES, PERIOD_KEYS, Rules
from weekbook.session import checkpoint, resolve_output_dir, tuned, wide_row_settings
from weekbook.sinks.tables import StoredTable
from weekbook.sources.layouts import (
    ORDER_LINES,
    PERIOD_INPUTS,
    REPORT_FILES,
    REPORT_ROWS,
    REPORT_SHEETS,
    WAREHOUSE_CHARGES,
)
from weekbook.sources.tables import Archive, InputTables
from weekbook.streaming.feeds import (
    MAX_FILES_PER_TRIGGER,
    process_available_batches,
    read_table_stream,
    union_streams,
    append_and_load_history,
)

# Each task sorts its input by week. Rows take about 20x their on-disk size in memory, so keep
# input partitions small enough to sort without spilling.
_LEDGER_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.parquet.compression.codec": "zstd",
}


def stream_master_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Incrementally update the master ledger as order lines and charges arrive independently.

    A line has no cost until its shipment arrives. Writes to ``live_ledger/ledger``.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/live_ledger"
    key_columns = [*PERIOD_KEYS, "entry_group"]
    history_table = StoredTable(
        spark, f"{job_dir}/arrivals", key_columns, by_week=True, gather=False
    )
    ledger_table = StoredTable(
        spark, f"{job_dir}/ledger", key_columns, by_week=True, gather=False
    )
    is_line = F.col("line_id").isNotNull()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _, history_df = append_and_load_history(history_table, batch_df, batch_id)
        ledger_df = master_ledger(
            history_df.where(is_line), history_df.where(~is_line), rules, deal="long"
        )
        ledger_table.upsert(
            _with_entry_group(ledger_df, F.when(is_line, F.col("order_id")))
        )

    events_df = union_streams(
        read_table_stream(spark, data_dir, ORDER_LINES, files_per_batch).drop("notes"),
        read_table_stream(spark, data_dir, WAREHOUSE_CHARGES, files_per_batch).where(
            is_shipment()
        ),
    )
    order_name = F.coalesce("order_name", "store_order_number")
    with tuned(spark, wide_row_settings(spark) | _LEDGER_SETTINGS):
        process_available_batches(
            _with_entry_group(events_df, order_name), job_dir, process_batch
        )
    return cast_decimals_to_double(ledger_table.read().select(*LEDGER_COLUMNS))


def stream_period_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Update weekly profit and inventory metrics as lines, charges and period inputs arrive.

    Each micro-batch is pre-aggregated to one row per order and one input entry per period before
    it is stored. Writes to ``live_summary/summary``.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/live_summary"
    history_table = StoredTable(spark, f"{job_dir}/arrivals", PERIOD_KEYS, by_week=True)
    summary_table = StoredTable(spark, f"{job_dir}/summary", PERIOD_KEYS)
    is_input = F.col("entry_id").isNotNull()
    latest_input_aggs = [
        F.max_by(name, "entry_id").alias(name) for name in ("entry_id", *INPUT_METRICS)
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _, history_df = append_and_load_history(
            history_table, aggregate_by_order(batch_df, *latest_input_aggs), batch_id
        )
        totals_df = aggregate_activity_totals(history_df.where(~is_input), rules)
        summary_table.upsert(
            join_period_inputs(totals_df, history_df.where(is_input)).select(
                *SUMMARY_COLUMNS
            )
        )

    lines_df, charges_df, inputs_df = (
        read_table_stream(spark, data_dir, table_schema, files_per_batch)
        for table_schema in (ORDER_LINES, WAREHOUSE_CHARGES, PERIOD_INPUTS)
    )
    process_available_batches(
        union_streams(build_activity_rows(lines_df, charges_df, rules), inputs_df),
        job_dir,
        process_batch,
    )
    return cast_decimals_to_double(summary_table.read())


def stream_combined_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Update each store's consolidated totals as reports arrive, including late reports.

    A report's sheets and rows must be written before it is listed in ``REPORT_FILES``, because
    its metrics are extracted only once. Writes to ``live_totals/totals``.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/live_totals"
    metrics_table = StoredTable(spark, f"{job_dir}/report_figures", ["store_id"])
    totals_table = StoredTable(spark, f"{job_dir}/totals", ["store_id"])
    metrics_by_section = {
        "financial": ("gross_revenue", "gross_profit", "gross_margin"),
        "inventory": ("starting_inventory", "bars_sold", "ending_inventory"),
        "pos": ("warehouse_bars",),
    }

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        tables = InputTables(spark, data_dir)
        files_df = checkpoint(files_df)
        sheets_df = _filter_to_id_range(
            tables.typed(REPORT_SHEETS), files_df, "report_id"
        )
        rows_df = _filter_to_id_range(tables.typed(REPORT_ROWS), sheets_df, "sheet_id")
        new_metrics_df = extract_report_metrics(Archive(files_df, sheets_df, rows_df))
        _, history_df = append_and_load_history(metrics_table, new_metrics_df, batch_id)
        metric_columns = (
            F.when(has_section_data(section), F.col(name)).alias(name)
            for section, names in metrics_by_section.items()
            for name in names
        )
        totals_table.upsert(
            aggregate_store_totals(history_df).select(
                "store_id", "reports_seen", *metric_columns
            )
        )

    process_available_batches(
        read_table_stream(spark, data_dir, REPORT_FILES, files_per_batch),
        job_dir,
        process_batch,
    )
    return cast_decimals_to_double(totals_table.read())


def _filter_to_id_range(df: DataFrame, ids_df: DataFrame, id_column: str) -> DataFrame:
    """Filter to the ID range of ``ids_df``. IDs increase with arrival, so old files are skipped."""
    return df.where(
        F.col(id_column).between(
            *ids_df.agg(F.min(id_column), F.max(id_column)).first()
        )
    )


def _with_entry_group(df: DataFrame, order_name: Column) -> DataFrame:
    """Add the ``entry_group`` upsert key, identifying an order, an unnamed line or a sample."""
    line_id, charge_id = (
        F.col(name).cast("string") for name in ("line_id", "charge_id")
    )
    entry_group = F.coalesce(
        F.concat(F.lit("order "), order_name),
        F.concat(F.lit("line "), line_id),
        F.concat(F.lit("charge "), charge_id),
    )
    return df.withColumn("entry_group", entry_group)
