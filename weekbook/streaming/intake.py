"""Streaming jobs that ingest delivered files into typed tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbook.functions.amounts import cast_decimals_to_double, total
from weekbook.functions.charges import billed_amount, classify_charge
from weekbook.operators.skew import filter_by_keys
from weekbook.rules import PERIOD_KEYS
from weekbook.session import checkpoint, run_concurrently, resolve_output_dir
from weekbook.sinks.tables import StoredTable, prune_to_batch_weeks
from weekbook.sources.decoding import BILLING, ORDERS, decode_files
from weekbook.sources.inbox import (
    parse_bill_charges,
    validate_files,
    parse_order_lines,
    rejected_files,
)
from weekbook.sources.layouts import INBOX_FILES, WAREHOUSE_CHARGES
from weekbook.streaming.feeds import (
    BATCH_ID_COLUMN,
    MAX_FILES_PER_TRIGGER,
    process_available_batches,
    read_table_stream,
    append_and_load_history,
)

_PERIOD_FOLDER_KEYS = [*PERIOD_KEYS, "folder"]


def stream_inbox_loader(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Ingest order exports and bills as they arrive; a valid resent file replaces the earlier one.

    Writes ``order_lines``, ``charges``, ``deliveries`` and ``quarantine`` under ``loaded``, and
    returns load statistics for each period and folder.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/loaded"
    deliveries_table = StoredTable(spark, f"{job_dir}/deliveries", _PERIOD_FOLDER_KEYS)
    quarantine_table = StoredTable(spark, f"{job_dir}/quarantine")
    lines_table = StoredTable(
        spark, f"{job_dir}/order_lines", PERIOD_KEYS, by_week=True
    )
    charges_table = StoredTable(spark, f"{job_dir}/charges", PERIOD_KEYS, by_week=True)
    is_valid = F.col("status") == "ok"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        blocks_df = checkpoint(decode_files(batch_df))
        _, history_df = append_and_load_history(
            deliveries_table, validate_files(blocks_df), batch_id
        )
        is_new = F.col(BATCH_ID_COLUMN) == batch_id
        latest_files_df = checkpoint(
            history_df.where(is_valid)
            .groupBy(*_PERIOD_FOLDER_KEYS)
            .agg(
                F.max("file_id").alias("file_id"),
                F.max_by(BATCH_ID_COLUMN, "file_id").alias(BATCH_ID_COLUMN),
            )
            .where(is_new)
        )
        exports_df, bills_df = (
            latest_files_df.where(F.col("folder") == name) for name in (ORDERS, BILLING)
        )
        latest_blocks_df = filter_by_keys(blocks_df, latest_files_df, ["file_id"])
        run_concurrently(
            spark,
            partial(
                lines_table.upsert, parse_order_lines(latest_blocks_df), exports_df
            ),
            partial(
                charges_table.upsert,
                parse_bill_charges(latest_blocks_df).drop("date_cells"),
                bills_df,
            ),
            partial(
                quarantine_table.append,
                rejected_files(history_df.where(is_new)),
                batch_id,
            ),
        )

    files_df = read_table_stream(spark, data_dir, INBOX_FILES, files_per_batch)
    process_available_batches(
        files_df.where(F.col("folder").isin(ORDERS, BILLING)), job_dir, process_batch
    )

    grouped_deliveries = deliveries_table.read().groupBy(*_PERIOD_FOLDER_KEYS)
    file_counts_df = grouped_deliveries.agg(
        F.count("*").alias("files"),
        F.count_if(~is_valid).alias("rejected"),
        F.max(F.when(is_valid, F.col("file_id"))).alias("loaded_file_id"),
    )
    totals_df = _stored_totals(lines_table, ORDERS, F.col("total")).union(
        _stored_totals(charges_table, BILLING, billed_amount())
    )
    load_stats_df = cast_decimals_to_double(
        file_counts_df.join(totals_df, _PERIOD_FOLDER_KEYS, "left")
    )
    return load_stats_df.fillna(0, ["stored_rows", "stored_amount"])


def stream_distinct_charges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Deduplicate billed charges, regardless of how far apart the duplicates arrive.

    Writes to ``distinct_charges/charges``, which also serves as the deduplication state.
    Duplicates share a week, so each micro-batch reads only the IDs in its own week partitions.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/distinct_charges"
    charges_table = StoredTable(spark, f"{job_dir}/charges", by_week=True)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_charges_df = batch_df.distinct()
        if charges_table.exists():
            new_charges_df = checkpoint(new_charges_df)
            new_charges_df = new_charges_df.join(
                prune_to_batch_weeks(charges_table.read(), new_charges_df),
                "charge_id",
                "left_anti",
            )
        charges_table.append(new_charges_df, batch_id)

    charges_df = read_table_stream(
        spark, data_dir, WAREHOUSE_CHARGES, files_per_batch
    ).select(
        "charge_id",
        *PERIOD_KEYS,
        classify_charge().alias("kind"),
        "store_order_number",
        "order_code",
        billed_amount().alias("billed"),
    )
    process_available_batches(charges_df, job_dir, process_batch)
    return cast_decimals_to_double(charges_table.read())


def _stored_totals(table: StoredTable, folder: str, amount: Column) -> DataFrame:
    grouped_by_period = table.read().groupBy(
        *PERIOD_KEYS, F.lit(folder).alias("folder")
    )
    return grouped_by_period.agg(
        F.count("*").alias("stored_rows"), total(amount).alias("stored_amount")
    )
