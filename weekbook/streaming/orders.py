"""Streaming jobs over order payments and shipments."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbook.functions.amounts import cast_decimals_to_double, total
from weekbook.functions.charges import is_order_shipment, shipment_cost
from weekbook.functions.dates import parse_bill_date, paid_day
from weekbook.operators.inputs import coerce_period_inputs
from weekbook.operators.ledger import project_order_lines, row_revenue
from weekbook.operators.sales import daily_revenue
from weekbook.operators.skew import skew_aware_join, collect_chunks, explode_chunks
from weekbook.rules import (
    CURRENT_RULES,
    IN_PERSON_SOURCE,
    ORDER_KEYS,
    PERIOD_KEYS,
    Rules,
)
from weekbook.session import checkpoint, resolve_output_dir
from weekbook.sinks.tables import StoredTable
from weekbook.sources.layouts import ORDER_LINES, WAREHOUSE_CHARGES
from weekbook.sources.tables import InputTables
from weekbook.streaming.feeds import (
    BATCH_ID_COLUMN,
    MAX_FILES_PER_TRIGGER,
    process_available_batches,
    read_table_stream,
    union_streams,
    append_and_load_history,
    state_on_disk,
)

# A shipment more than this many days after a payment is treated as unrelated to it.
MAX_LAG_DAYS = 42


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Aggregate revenue by store and UTC payment date; late exports update the original date.

    Writes to ``daily_revenue/totals``.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/daily_revenue"
    totals_table = StoredTable(spark, f"{job_dir}/totals", ["store_id", "paid_date"])
    revenue_df = daily_revenue(
        read_table_stream(spark, data_dir, ORDER_LINES, files_per_batch)
    )
    process_available_batches(
        revenue_df,
        job_dir,
        lambda updates_df, _: totals_table.upsert(updates_df),
        "update",
    )
    return cast_decimals_to_double(totals_table.read())


def stream_stock_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Flag weeks whose orders so far reach all (``out``) or half (``low``) of starting inventory.

    Product returns can clear an alert. Writes to ``stock_alerts/alerts``.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stock_alerts"
    alerts_table = StoredTable(spark, f"{job_dir}/alerts", PERIOD_KEYS)
    inputs_df = coerce_period_inputs(InputTables(spark, data_dir).entries)
    remaining = F.col("starting_inventory") - F.col("bars_ordered")
    alert_level = F.when(remaining <= 0, "out").when(
        remaining <= F.col("bars_ordered"), "low"
    )

    def process_batch(updates_df: DataFrame, _: int) -> None:
        updates_df = checkpoint(updates_df)
        stock_levels_df = updates_df.join(inputs_df, PERIOD_KEYS).select(
            *PERIOD_KEYS,
            "starting_inventory",
            "bars_ordered",
            remaining.alias("remaining"),
            alert_level.alias("level"),
        )
        alerts_table.upsert(
            stock_levels_df.where(F.col("level").isNotNull()), keys=updates_df
        )

    bars_ordered_df = (
        project_order_lines(
            read_table_stream(spark, data_dir, ORDER_LINES, files_per_batch), rules
        )
        .groupBy(*PERIOD_KEYS)
        .agg(total("total_bars_sold").alias("bars_ordered"))
    )
    process_available_batches(bars_ordered_df, job_dir, process_batch, "update")
    return cast_decimals_to_double(alerts_table.read())


def stream_open_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Track orders awaiting shipment, removing each one when its shipment charge arrives.

    The state store holds one row per order plus one per export of that order, so a micro-batch
    processes only the affected orders and scans the output table once. Writes to
    ``open_orders/orders``.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/open_orders"
    open_orders_table = StoredTable(spark, f"{job_dir}/orders", ORDER_KEYS)
    is_open = ~F.col("shipped") & ~F.col("in_person")

    def process_batch(updates_df: DataFrame, _: int) -> None:
        updates_df = checkpoint(updates_df)
        exports_df = updates_df.select(
            *ORDER_KEYS, F.col("export").alias("last_period"), "bars"
        )
        existing_df = (
            open_orders_table.read()
            if open_orders_table.exists()
            else updates_df.limit(0)
        )
        # If this batch doesn't update an order's latest export, the order can't become open and
        # keeps its stored bar count.
        orders_df = checkpoint(
            updates_df.where(F.col("export").isNull())
            .drop("bars")
            .join(exports_df, [*ORDER_KEYS, "last_period"], "left")
            .join(
                existing_df.select(*ORDER_KEYS, F.col("bars").alias("listed_bars")),
                ORDER_KEYS,
                "left",
            )
            .withColumn("bars", F.coalesce("bars", "listed_bars"))
        )
        open_orders_table.upsert(
            orders_df.where(is_open).select(
                *ORDER_KEYS, "first_period", "bars", "revenue"
            ),
            keys=orders_df.where(~is_open & F.col("listed_bars").isNotNull()),
        )

    lines_df = project_order_lines(
        _stream_named_order_lines(spark, data_dir, files_per_batch), rules
    ).select(
        *PERIOD_KEYS,
        F.col("order_id").alias("order_name"),
        "line_id",
        F.col("total_bars_sold").alias("bars"),
        row_revenue().alias("revenue"),
        F.col("source").eqNullSafe(IN_PERSON_SOURCE).alias("in_person"),
        F.explode(F.array("period_no", F.lit(None))).alias("export"),
    )
    shipments_df = _stream_order_shipments(spark, data_dir, files_per_batch).select(
        *ORDER_KEYS
    )
    with state_on_disk(spark):
        process_available_batches(
            _aggregate_order_states(union_streams(lines_df, shipments_df)),
            job_dir,
            process_batch,
            "update",
        )
    return cast_decimals_to_double(open_orders_table.read())


def stream_shipment_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Match payments to shipments across bills and compute the fulfilment lag in days.

    A match is appended in the micro-batch where the second of its two events arrives. Events are
    partitioned by the calendar week of their own date, so a batch scans only the partitions that
    can contain a match, and joins only pairs that include a new event. Writes to
    ``shipment_matches/matches``.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/shipment_matches"
    history_table = StoredTable(spark, f"{job_dir}/arrivals", ORDER_KEYS, by_week=True)
    matches_table = StoredTable(spark, f"{job_dir}/matches")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _, history_df = append_and_load_history(
            history_table, batch_df.distinct(), batch_id, math.ceil(MAX_LAG_DAYS / 7)
        )
        # Deduplicate across batches so that a repeated charge doesn't count as a new shipment.
        deduplicated_df = checkpoint(
            history_df.groupBy(*batch_df.columns).agg(
                (F.min(BATCH_ID_COLUMN) == batch_id).alias("is_new")
            )
        )
        payments_df, shipments_df = (
            deduplicated_df.dropna(subset=[key]) for key in ("line_id", "charge_id")
        )
        is_new = F.col("is_new")
        matches_df = _join_payments_to_shipments(
            payments_df.where(is_new), shipments_df
        ).unionByName(
            _join_payments_to_shipments(
                payments_df.where(~is_new), shipments_df.where(is_new)
            )
        )
        matches_table.append(matches_df, batch_id)

    payment_events_df = _stream_named_order_lines(
        spark, data_dir, files_per_batch
    ).select(*ORDER_KEYS, "line_id", paid_day(F.col("paid_at")).alias("day"))
    shipment_events_df = _stream_order_shipments(
        spark, data_dir, files_per_batch
    ).select(
        *ORDER_KEYS,
        "charge_id",
        parse_bill_date(F.col("actual_shipment_date")).alias("day"),
        shipment_cost().alias("shipment_cost"),
    )
    week = F.floor(F.unix_date("day") / 7).cast("int")
    events_df = (
        union_streams(payment_events_df, shipment_events_df)
        .where(F.col("day").isNotNull())
        .withColumn("period_no", week)
    )
    process_available_batches(events_df, job_dir, process_batch)
    return cast_decimals_to_double(matches_table.read())


def _stream_named_order_lines(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> DataFrame:
    lines_df = read_table_stream(spark, data_dir, ORDER_LINES, files_per_batch)
    return lines_df.where(F.col("order_name").isNotNull())


def _stream_order_shipments(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> DataFrame:
    charges_df = read_table_stream(spark, data_dir, WAREHOUSE_CHARGES, files_per_batch)
    return charges_df.where(is_order_shipment()).withColumnRenamed(
        "store_order_number", "order_name"
    )


def _aggregate_order_states(events_df: DataFrame) -> DataFrame:
    """Aggregate running totals per order and ``export``; a null export covers the whole order.

    Events with a null period are shipments. ``revenue`` and ``in_person`` come from the first
    line of the latest export.
    """
    is_line = F.col("period_no").isNotNull()
    line_priority = F.when(is_line, F.struct("period_no", F.bitwise_not("line_id")))
    return events_df.groupBy(*ORDER_KEYS, "export").agg(
        total("bars").alias("bars"),
        F.min("period_no").alias("first_period"),
        F.max("period_no").alias("last_period"),
        *(
            F.max_by(name, line_priority).alias(name)
            for name in ("revenue", "in_person")
        ),
        F.bool_or(~is_line).alias("shipped"),
    )


def _join_payments_to_shipments(
    payments_df: DataFrame, shipments_df: DataFrame
) -> DataFrame:
    """Join each payment to its order's shipments dated 0 to ``MAX_LAG_DAYS`` days later.

    The range join buckets dates into ``MAX_LAG_DAYS``-day bins, so a payment is compared only
    with shipments in its own bin and the next.
    """
    date_bin = F.floor(F.unix_date("day") / MAX_LAG_DAYS)
    candidate_bins = F.explode(F.array(date_bin, date_bin + 1))
    binned_payments_df = payments_df.select(
        *ORDER_KEYS,
        candidate_bins.alias("span"),
        "line_id",
        F.col("day").alias("paid_day"),
    )
    binned_shipments_df = shipments_df.select(
        *ORDER_KEYS, date_bin.alias("span"), "charge_id", "day", "shipment_cost"
    )
    join_keys = [*ORDER_KEYS, "span"]
    lag_days = F.datediff("day", "paid_day")
    return (
        explode_chunks(
            skew_aware_join(
                binned_payments_df,
                collect_chunks(binned_shipments_df, join_keys),
                join_keys,
            ),
            "span",
            "line_id",
        )
        .where(lag_days.between(0, MAX_LAG_DAYS))
        .select(
            "line_id",
            "charge_id",
            *ORDER_KEYS,
            lag_days.alias("lag_days"),
            "shipment_cost",
        )
    )
