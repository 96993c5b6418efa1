"""Jobs that incrementally upsert entries, exports and corrected bills into stored tables.

Each job has an idempotent step that applies one batch, so batches can be replayed or reordered.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbook.functions.amounts import cast_decimals_to_double
from weekbook.operators.billing import latest_revisions
from weekbook.operators.inputs import coerce_period_inputs
from weekbook.operators.orders import (
    ORDER_BOOK_COLUMNS,
    ORDER_BOOK_FIELDS,
    ORDER_HEADER_DERIVED_FIELDS,
    aggregate_exported_orders,
    deduplicate_exported_orders,
    merge_orders,
)
from weekbook.operators.skew import filter_by_keys
from weekbook.operators.summary import SUMMARY_COLUMNS, summarize
from weekbook.rules import CURRENT_RULES, ORDER_KEYS, PERIOD_KEYS, Rules
from weekbook.session import checkpoint, run_concurrently, resolve_output_dir
from weekbook.sinks.tables import StoredTable
from weekbook.sources.tables import InputTables


def merge_period_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the owners' manual entries and return the latest inputs for each period.

    Upserts the entries into ``period_figures`` in up to ``batches`` batches.
    """
    inputs_table = StoredTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/period_figures", PERIOD_KEYS
    )
    for entries in _split_into_range_batches(
        InputTables(spark, data_dir).entries, "entry_id", batches
    ):
        upsert_entries(inputs_table, entries)
    return cast_decimals_to_double(inputs_table.read())


def upsert_entries(inputs_table: StoredTable, entries: DataFrame) -> None:
    """Upsert the entries that are newer than the stored entry for their period."""
    incoming = coerce_period_inputs(entries)
    if inputs_table.exists():
        incoming = _filter_newer_versions(incoming, inputs_table.read(), "entry_id")
    inputs_table.upsert(incoming)


def merge_order_book(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Merge overlapping weekly exports into one orders table, preferring the latest export.

    Upserts the exports into ``order_book`` in up to ``batches`` batches. Lines without an order
    name are quarantined in ``unnamed_lines``.
    """
    lines = InputTables(spark, data_dir).lines
    output_path = resolve_output_dir(spark, output_dir)
    orders_table = StoredTable(spark, f"{output_path}/order_book", ORDER_KEYS)
    quarantine_table = StoredTable(spark, f"{output_path}/unnamed_lines", ["line_id"])

    def merge_exports() -> None:
        columns = (
            *PERIOD_KEYS,
            "order_name",
            *ORDER_BOOK_FIELDS,
            *ORDER_HEADER_DERIVED_FIELDS,
        )
        exports = checkpoint(aggregate_exported_orders(lines, rules).select(*columns))
        for batch in _split_into_range_batches(exports, "period_no", batches):
            upsert_orders(orders_table, batch)

    unnamed_lines = lines.where(F.col("order_name").isNull()).hint("rebalance")
    run_concurrently(
        spark, merge_exports, partial(quarantine_table.upsert, unnamed_lines)
    )
    return cast_decimals_to_double(orders_table.read().select(*ORDER_BOOK_COLUMNS))


def upsert_orders(orders_table: StoredTable, exports: DataFrame) -> None:
    """Upsert orders from complete exports into the order book, rewriting only those orders."""
    incoming = deduplicate_exported_orders(exports)
    orders_table.upsert(
        merge_orders(incoming, orders_table.read())
        if orders_table.exists()
        else incoming
    )


def restate_corrected_periods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Recompute only the periods whose bill was reissued, and return all stored summaries.

    Maintains ``restated_summary``, which the first run initializes from the original bills.
    """
    tables = InputTables(spark, data_dir)
    summary_table = StoredTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/restated_summary", PERIOD_KEYS
    )
    if not summary_table.exists():
        summary_table.replace(
            summarize(tables.lines, tables.charges, tables.entries, rules).select(
                *SUMMARY_COLUMNS,
                F.lit(None).cast("int").alias("revision"),
                F.col("gross_profit").alias("previous_gross_profit"),
            )
        )
    apply_corrections(
        summary_table, tables.lines, tables.corrections, tables.entries, rules
    )
    metric_cols = (
        "revenue",
        "shipment_cost",
        "overhead_cost",
        "bars_sold",
        "gross_profit",
    )
    return cast_decimals_to_double(
        summary_table.read().select(
            *PERIOD_KEYS, "revision", *metric_cols, "previous_gross_profit"
        )
    )


def apply_corrections(
    summary_table: StoredTable,
    lines: DataFrame,
    corrections: DataFrame,
    entries: DataFrame,
    rules: Rules = CURRENT_RULES,
) -> None:
    """Recompute and atomically upsert periods with a newer bill revision than the stored one."""
    stored = summary_table.read()
    pending_revisions = checkpoint(
        _filter_newer_versions(latest_revisions(corrections), stored, "revision").join(
            stored.select(*PERIOD_KEYS, "previous_gross_profit"), PERIOD_KEYS, "left"
        )
    )
    if pending_revisions.isEmpty():
        return
    bills = filter_by_keys(corrections, pending_revisions, [*PERIOD_KEYS, "revision"])
    restated = summarize(
        filter_by_keys(lines, pending_revisions, PERIOD_KEYS), bills, entries, rules
    )
    summary_table.upsert(
        restated.join(pending_revisions, PERIOD_KEYS).select(*stored.columns)
    )


def _filter_newer_versions(
    incoming: DataFrame, stored: DataFrame, version_col: str
) -> DataFrame:
    """Keep incoming periods that have no stored version or a higher ``version_col`` value."""
    return (
        incoming.join(
            stored.select(*PERIOD_KEYS, F.col(version_col).alias("stored")),
            PERIOD_KEYS,
            "left",
        )
        .where(F.col("stored").isNull() | (F.col(version_col) > F.col("stored")))
        .drop("stored")
    )


def _split_into_range_batches(
    df: DataFrame, column: str, num_batches: int
) -> Iterator[DataFrame]:
    """Split ``df`` into up to ``num_batches`` consecutive ranges of a non-null integer column."""
    low, high = (bound or 0 for bound in df.agg(F.min(column), F.max(column)).first())
    width = (high - low) // num_batches + 1
    for start in range(low, high + 1, width):
        yield df.where(F.col(column).between(start, min(start + width - 1, high)))
