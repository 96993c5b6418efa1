"""Build the line-level ledger from order lines, warehouse costs, samples and send-outs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekbook.functions import reusable
from weekbook.functions.amounts import safe_divide
from weekbook.functions.cells import AMOUNT_TYPE
from weekbook.functions.charges import (
    is_order_shipment,
    is_sample,
    is_sendout,
    shipment_cost,
)
from weekbook.functions.packs import (
    classify_pack,
    classify_sample,
    line_cogs,
    to_base_units,
)
from weekbook.operators.skew import (
    CHUNK_COLUMN,
    RepartitionMode,
    skew_aware_join,
    collect_chunks,
    explode_chunks,
)
from weekbook.rules import (
    CURRENT_RULES,
    LEGACY_RULES,
    PERIOD_KEYS,
    SAMPLE_SOURCE,
    SENDOUT_EMAIL,
    SENDOUT_SOURCE,
    Rules,
)

PACK_COLUMN = "box_or_bar_or_case"
LEGACY_PACK_COLUMN = "box_or_bar"
EXCLUDE_FLAG_COLUMN = "exclude_from_bars_sold"

# Ledger entry columns, in report order.
ENTRY_COLUMNS = [
    "order_id",
    "order_date",
    "email",
    PACK_COLUMN,
    "source",
    "line_item_quantity",
    "total_bars_sold",
    "line_item_price",
    "subtotal",
    "discount",
    "shipping",
    "tax",
    "total",
    "bar_cogs",
    "total_shipping_cost",
    EXCLUDE_FLAG_COLUMN,
]
LEDGER_COLUMNS = [*PERIOD_KEYS, "line_id", "charge_id", *ENTRY_COLUMNS]

# A send-out is still the store's inventory, so all amounts except its shipping cost are zeroed.
SENDOUT_ZEROED_COLUMNS = [
    "line_item_price",
    "subtotal",
    "discount",
    "shipping",
    "tax",
    "total",
    "bar_cogs",
]

# Join keys that match orders to shipments within the same period.
PERIOD_ORDER_KEYS = [*PERIOD_KEYS, "order_id"]


def row_revenue() -> Column:
    """Return total less tax and shipping; null unless all are set, as on order header rows only."""
    return F.col("total") - F.col("tax") - F.col("shipping")


@reusable
def line_entry(rules: Rules) -> list[Column]:
    """Return the columns that map an order line to a ledger entry, excluding warehouse cost."""
    pack = classify_pack(F.col("lineitem_price"), rules.line_bands)
    bars = to_base_units(pack, F.col("lineitem_quantity"))
    entry_exprs = {
        "order_id": F.col("order_name"),
        "order_date": F.col("paid_at"),
        "email": F.col("email"),
        PACK_COLUMN: pack,
        "source": F.col("order_source"),
        "line_item_quantity": F.col("lineitem_quantity"),
        "total_bars_sold": bars,
        "line_item_price": F.col("lineitem_price"),
        "subtotal": F.col("subtotal"),
        "discount": F.col("discount_amount"),
        "shipping": F.col("shipping"),
        "tax": F.col("taxes"),
        "total": F.col("total"),
        "bar_cogs": line_cogs(bars, rules),
        EXCLUDE_FLAG_COLUMN: F.lit(False),
    }
    return [expr.alias(name) for name, expr in entry_exprs.items()]


def project_order_lines(lines_df: DataFrame, rules: Rules = CURRENT_RULES) -> DataFrame:
    """Return one ledger row per order line, with pack, bars and COGS but no warehouse cost."""
    return lines_df.select(*PERIOD_KEYS, "line_id", *line_entry(rules))


@reusable
def sample_entry(rules: Rules) -> list[Column]:
    """Return the columns that map a sample charge to a ledger entry, zeroing send-out amounts."""
    quantity = F.col("total_quantity")
    price = F.col("total_price")
    pack = classify_sample(price, quantity, rules)
    bars = to_base_units(pack, quantity)
    sendout = is_sendout(rules)
    null_amount = F.lit(None).cast(AMOUNT_TYPE)
    entry_exprs = {
        "order_id": F.col("order_code"),
        "order_date": F.col("actual_shipment_date"),
        "email": F.when(sendout, SENDOUT_EMAIL).otherwise(rules.sample_email),
        PACK_COLUMN: pack,
        "source": F.when(sendout, SENDOUT_SOURCE).otherwise(SAMPLE_SOURCE),
        "line_item_quantity": quantity,
        "total_bars_sold": bars,
        "line_item_price": safe_divide(price, quantity),
        "subtotal": null_amount,
        "discount": F.col("custom_discount"),
        "shipping": null_amount,
        "tax": F.col("total_tax"),
        "total": null_amount,
        "bar_cogs": line_cogs(bars, rules),
        "total_shipping_cost": shipment_cost(rules),
        EXCLUDE_FLAG_COLUMN: sendout,
    }
    for name in SENDOUT_ZEROED_COLUMNS:
        entry_exprs[name] = F.when(sendout, 0).otherwise(entry_exprs[name])
    return [expr.alias(name) for name, expr in entry_exprs.items()]


def project_samples(charges_df: DataFrame, rules: Rules = CURRENT_RULES) -> DataFrame:
    """Return one ledger row per shipment with no order reference (a free sample or send-out)."""
    return charges_df.where(is_sample()).select(
        *PERIOD_KEYS, "charge_id", *sample_entry(rules)
    )


def order_shipments(charges_df: DataFrame, rules: Rules = CURRENT_RULES) -> DataFrame:
    """Return the shipments that reference an order, with their cost."""
    return charges_df.where(is_order_shipment()).select(
        *PERIOD_KEYS,
        F.col("store_order_number").alias("order_id"),
        "charge_id",
        shipment_cost(rules).alias("total_shipping_cost"),
    )


def orders_only_ledger(
    lines_df: DataFrame,
    rules: Rules = CURRENT_RULES,
    keys: Sequence[str] = (*PERIOD_KEYS, "line_id"),
) -> DataFrame:
    """Build the ledger before the bill arrives, without warehouse cost, samples or exclusion flag."""
    ledger_df = lines_df.select(*keys, *line_entry(rules)).drop(EXCLUDE_FLAG_COLUMN)
    return ledger_df.withColumn("total_shipping_cost", F.lit(None).cast(AMOUNT_TYPE))


def master_ledger(
    lines_df: DataFrame,
    charges_df: DataFrame,
    rules: Rules = CURRENT_RULES,
    deal: RepartitionMode = "all",
) -> DataFrame:
    """Join each order line to its order's shipments in the same period, and append the samples.

    Each row has the full amounts of both the line and the shipment, so multi-line orders duplicate
    a shipment's cost and split shipments duplicate a line's revenue. Shipments whose order is not
    in the period's export are dropped. Unshipped lines appear once, unless the rules drop them.

    The output is partitioned by week, except for orders with many shipments, which are salted.
    Callers that don't need this partitioning can set ``deal`` to shuffle fewer rows; see
    :func:`explode_chunks` for the repartition modes.
    """
    shipment_chunks_df = collect_chunks(
        order_shipments(charges_df, rules), PERIOD_ORDER_KEYS
    )
    join_type = "inner" if rules.shipped_only else "left"
    joined_df = skew_aware_join(
        project_order_lines(lines_df, rules),
        shipment_chunks_df,
        PERIOD_ORDER_KEYS,
        join_type,
    )
    shipment_cols = ("charge_id", "total_shipping_cost")
    samples_df = project_samples(charges_df, rules).withColumn(
        CHUNK_COLUMN, F.array(F.struct(*shipment_cols))
    )
    combined_df = joined_df.unionByName(
        samples_df.drop(*shipment_cols), allowMissingColumns=True
    )
    return explode_chunks(combined_df, "period_no", "line_id", deal).select(
        *LEDGER_COLUMNS
    )


def shipped_only_ledger(lines_df: DataFrame, charges_df: DataFrame) -> DataFrame:
    """Build the master ledger with the legacy rules and schema."""
    ledger_df = master_ledger(lines_df, charges_df, LEGACY_RULES)
    return ledger_df.withColumnRenamed(PACK_COLUMN, LEGACY_PACK_COLUMN).drop(
        EXCLUDE_FLAG_COLUMN
    )


def ledger_without_fanout(
    lines_df: DataFrame, charges_df: DataFrame, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Build a ledger with exactly one row per order line, plus the samples.

    An order's shipment costs are summed and assigned to its first line with a non-null total,
    falling back to its first line. Joining them back on ``line_id`` avoids skew from large orders.
    """
    order_lines_df = project_order_lines(lines_df, rules)
    first_line_with_total = F.min(F.when(F.col("total").isNotNull(), F.col("line_id")))
    target_lines_df = order_lines_df.groupBy(*PERIOD_ORDER_KEYS).agg(
        F.coalesce(first_line_with_total, F.min("line_id")).alias("line_id")
    )
    costs_df = (
        order_shipments(charges_df, rules)
        .groupBy(*PERIOD_ORDER_KEYS)
        .agg(F.sum("total_shipping_cost").alias("total_shipping_cost"))
        .join(target_lines_df, PERIOD_ORDER_KEYS)
        .select("line_id", "total_shipping_cost")
    )
    joined_df = order_lines_df.join(costs_df, "line_id", "left")
    combined_df = joined_df.unionByName(
        project_samples(charges_df, rules), allowMissingColumns=True
    )
    return combined_df.select(*LEDGER_COLUMNS)


def normalize_ledger_schema(df: DataFrame) -> DataFrame:
    """Coalesce the current and legacy pack columns, preferring the current one."""
    return df.withColumn(PACK_COLUMN, F.coalesce(PACK_COLUMN, LEGACY_PACK_COLUMN)).drop(
        LEGACY_PACK_COLUMN
    )
