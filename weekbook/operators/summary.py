"""Profit and stock metrics per period.

The metrics are defined as sums over the master ledger, but are computed without materializing it.
An order with n lines and m shipments fans out to n x m ledger rows, so its line amounts count m
times and its shipment costs n times. Pre-aggregating each side by order and multiplying gives the
same totals with one scan of each table and no join, regardless of order or store size.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekbook.functions import reusable
from weekbook.functions.amounts import HIGH_PRECISION_TOTAL_TYPE, safe_divide, total
from weekbook.functions.cells import folded, trimmed
from weekbook.functions.charges import billed_amount, classify_charge, is_overhead
from weekbook.functions.packs import total_cogs
from weekbook.operators.inputs import INPUT_METRICS, coerce_period_inputs
from weekbook.operators.ledger import (
    EXCLUDE_FLAG_COLUMN,
    PACK_COLUMN,
    line_entry,
    row_revenue,
    sample_entry,
)
from weekbook.rules import (
    CURRENT_RULES,
    PERIOD_KEYS,
    SENDOUT_EMAIL,
    SENDOUT_SOURCE,
    Rules,
)

UNITS_SOLD_COLUMNS = {"case": "cases_sold", "box": "boxes_sold", "bar": "singles_sold"}
UNITS_RECOUNTED_COLUMNS = {
    "case": "cases_recounted",
    "box": "boxes_recounted",
    "bar": "singles_recounted",
}

SUMMARY_COLUMNS = [
    *PERIOD_KEYS,
    "revenue",
    "shipping_collected",
    "taxes_collected",
    "cogs",
    "shipment_cost",
    "overhead_cost",
    "payment_processing_fee",
    "fulfilment_cost",
    "gross_profit",
    "gross_margin",
    "starting_inventory",
    *UNITS_SOLD_COLUMNS.values(),
    "bars_sold",
    "ending_inventory",
]


@reusable
def ledger_measures() -> dict[str, Column]:
    """Return the expressions for a ledger row's contribution to each period total.

    Units sold exclude rows that match the send-out marker exactly. The recount also excludes rows
    whose marker differs in case or surrounding whitespace, which lets it detect edited ledgers.
    """
    is_sale = ~F.col("source").eqNullSafe(SENDOUT_SOURCE)
    # Check for the markers' separators first to short-circuit the trim on nearly all rows.
    has_sendout_email = F.col("email").contains(" ") & (
        F.upper(trimmed("email")) == SENDOUT_EMAIL
    )
    has_sendout_source = F.col("source").contains("_") & (
        folded("source") == SENDOUT_SOURCE
    )
    has_no_sendout_marker = ~(has_sendout_email | has_sendout_source).eqNullSafe(True)

    def get_pack_quantity(pack: str, condition: Column) -> Column:
        return F.when(
            (F.col(PACK_COLUMN) == pack) & condition, F.col("line_item_quantity")
        )

    return {
        "revenue": row_revenue(),
        "shipping_collected": F.col("shipping"),
        "taxes_collected": F.col("tax"),
        **{
            name: get_pack_quantity(pack, is_sale)
            for pack, name in UNITS_SOLD_COLUMNS.items()
        },
        **{
            name: get_pack_quantity(pack, has_no_sendout_marker)
            for pack, name in UNITS_RECOUNTED_COLUMNS.items()
        },
        "bars_sold": F.when(~F.col(EXCLUDE_FLAG_COLUMN), F.col("total_bars_sold")),
        "sendout_bars": F.when(F.col(EXCLUDE_FLAG_COLUMN), F.col("total_bars_sold")),
    }


def ledger_totals(ledger_df: DataFrame) -> DataFrame:
    """Aggregate an existing ledger, such as one loaded from files, into totals per period."""
    return ledger_df.groupBy(*PERIOD_KEYS).agg(
        F.count("*").alias("ledger_rows"),
        F.count_if(F.col("total_shipping_cost").isNull()).alias("rows_without_cost"),
        total(
            F.col("bar_cogs").cast(HIGH_PRECISION_TOTAL_TYPE), HIGH_PRECISION_TOTAL_TYPE
        ).alias("cogs"),
        total("total_shipping_cost").alias("shipment_cost"),
        *(total(expr).alias(name) for name, expr in ledger_measures().items()),
    )


def build_activity_rows(
    lines_df: DataFrame,
    charges_df: DataFrame,
    rules: Rules = CURRENT_RULES,
    other_rules: Rules | None = None,
) -> DataFrame:
    """Project lines and charges to their per-order contributions and union them.

    Supports streaming DataFrames. If ``other_rules`` is given, also adds ``other_bars_sold``, the
    row's bars sold under those rules.
    """

    def build_other_entry(
        entry_builder: Callable[[Rules], list[Column]],
    ) -> list[Column]:
        return (
            [F.struct(*entry_builder(other_rules)).alias("other")]
            if other_rules
            else []
        )

    def build_other_bars_sold(is_item: Column) -> list[Column]:
        bars = F.when(
            is_item & ~F.col("other")[EXCLUDE_FLAG_COLUMN],
            F.col("other.total_bars_sold"),
        )
        return [bars.alias("other_bars_sold")] if other_rules else []

    line_entries_df = lines_df.select(
        *PERIOD_KEYS, "line_id", *line_entry(rules), *build_other_entry(line_entry)
    )
    charge_entries_df = charges_df.select(
        *PERIOD_KEYS,
        *_derived_charge_columns(),
        *sample_entry(rules),
        *build_other_entry(sample_entry),
    )
    return line_entries_df.select(
        *PERIOD_KEYS, *_line_activity_columns(), *build_other_bars_sold(F.lit(True))
    ).unionByName(
        charge_entries_df.select(
            *PERIOD_KEYS,
            *_charge_activity_columns(),
            *build_other_bars_sold(F.col("kind") == "sample"),
        ),
        allowMissingColumns=True,
    )


def aggregate_by_order(activity_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum :func:`build_activity_rows` output by period and order, along with any ``extra_aggs``.

    The output retains the input columns, so partial aggregates can be stored and re-aggregated.
    """
    sum_columns = (
        "items",
        "charges",
        "billed",
        "parcel_cost",
        "overhead",
        "other_bars_sold",
    )
    source_key = F.when(F.col("order_id").isNull(), F.col("source")).alias("own_source")
    return (
        activity_df.groupBy(*PERIOD_KEYS, "kind", "order_id", source_key)
        .agg(
            F.min("line_id").alias("line_id"),
            F.min_by("source", "line_id").alias("source"),
            *(
                F.sum(name).alias(name)
                for name in (*sum_columns, *ledger_measures())
                if name in activity_df.columns
            ),
            *extra_aggs,
        )
        .withColumn("source", F.coalesce("own_source", "source"))
        .drop("own_source")
    )


def build_order_activity(
    activity_df: DataFrame, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Apply :func:`aggregate_by_order` and add each row's ledger fan-out multipliers.

    ``kind`` is ``order`` for order lines and for shipments that reference an order. Other charges
    are grouped per period as ``sample``, ``sendout``, ``overhead`` or ``miscased``, and lines
    without an order ID are grouped by source. In addition to the ledger measures, each row has:

    - ``source``: the source of the order's first line;
    - ``items``: the number of order lines or samples, each booked ``item_repeats`` times;
    - ``charges``, ``billed``: the number of bill rows and the sum of all their fees;
    - ``parcel_cost``: the shipment cost of those charges, booked ``cost_repeats`` times;
    - ``overhead``: the total fees of the overhead charges.
    """
    cost_repeats = F.when(F.col("kind") == "order", F.col("items"))
    return aggregate_by_order(activity_df).withColumns(
        {
            "item_repeats": _item_repeat_count(rules),
            "cost_repeats": cost_repeats.otherwise(F.least("items", F.lit(1))),
        }
    )


@reusable
def booked(*measures: str) -> list[Column]:
    """Return aggregates over :func:`build_order_activity` for each measure's ledger total."""
    return [total(F.col(name) * F.col("item_repeats")).alias(name) for name in measures]


def booked_shipment_cost() -> Column:
    """Return an aggregate over :func:`build_order_activity` for the ledger's shipment cost."""
    return total(F.col("parcel_cost") * F.col("cost_repeats"))


def booked_overhead() -> Column:
    """Return an aggregate over :func:`build_order_activity` for fees on non-shipment charges."""
    return total("overhead")


def period_totals(
    lines_df: DataFrame, charges_df: DataFrame, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Compute master ledger totals and overhead for every period with a line or a charge."""
    return aggregate_activity_totals(
        build_activity_rows(lines_df, charges_df, rules), rules
    )


def aggregate_activity_totals(
    activity_df: DataFrame, rules: Rules = CURRENT_RULES, *extra_aggs: Column
) -> DataFrame:
    """Compute :func:`period_totals` and ``extra_aggs`` from :func:`build_activity_rows` output."""
    return (
        build_order_activity(activity_df, rules)
        .groupBy(*PERIOD_KEYS)
        .agg(
            *booked(*ledger_measures()),
            booked_shipment_cost().alias("shipment_cost"),
            booked_overhead().alias("overhead_cost"),
            *extra_aggs,
        )
        .withColumn("cogs", total_cogs(F.col("bars_sold"), rules))
    )


def join_period_inputs(totals_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Join the owner's inputs to :func:`period_totals` and derive profit and inventory.

    Metrics that depend on a missing fee or starting inventory are null. Tax is a pass-through and
    is excluded from profit. Ending inventory ignores restocks and may be negative.
    """
    inputs_df = coerce_period_inputs(entries_df).select(*PERIOD_KEYS, *INPUT_METRICS)
    fulfilment_cost = (
        F.col("shipment_cost")
        + F.col("overhead_cost")
        + F.col("payment_processing_fee")
    )
    joined_df = totals_df.join(inputs_df, PERIOD_KEYS, "left").withColumn(
        "fulfilment_cost", fulfilment_cost
    )
    return _with_profit_and_inventory(joined_df)


def summarize(
    lines_df: DataFrame,
    charges_df: DataFrame,
    entries_df: DataFrame,
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Return one row per period with all metrics used by summaries, statements and balances."""
    return join_period_inputs(period_totals(lines_df, charges_df, rules), entries_df)


def compare_rules(
    lines_df: DataFrame,
    charges_df: DataFrame,
    entries_df: DataFrame,
    rules: Rules,
    other_rules: Rules,
) -> DataFrame:
    """Extend :func:`summarize` with revenue, bars and profit under ``other_rules`` as ``other_*``.

    Both rule sets share the same scan and shuffles. Rules affect which lines are included, their
    pack types and the cost per bar, but not the amounts billed by the warehouse.
    """
    other_repeats = _item_repeat_count(other_rules)
    totals_df = aggregate_activity_totals(
        build_activity_rows(lines_df, charges_df, rules, other_rules),
        rules,
        total(F.col("revenue") * other_repeats).alias("other_revenue"),
        total(F.col("shipping_collected") * other_repeats).alias("other_shipping"),
        total(F.col("other_bars_sold") * other_repeats).alias("other_bars_sold"),
    )
    other_gross_revenue = F.col("other_revenue") + F.col("other_shipping")
    other_profit = (
        other_gross_revenue
        - total_cogs(F.col("other_bars_sold"), other_rules)
        - F.col("fulfilment_cost")
    )
    return join_period_inputs(totals_df, entries_df).withColumn(
        "other_gross_profit", other_profit
    )


def summarize_ledger(ledger_df: DataFrame, inputs_df: DataFrame) -> DataFrame:
    """Like :func:`summarize`, but from a saved ledger that may contain manual corrections.

    ``inputs_df`` has one row per requested period with the values that the ledger lacks:
    ``fulfilment_cost``, ``starting_inventory``, ``pos_bars`` and ``tot_pos_bars``.
    """
    totals_df = ledger_totals(ledger_df)
    return _with_profit_and_inventory(
        inputs_df.join(totals_df, PERIOD_KEYS, "left").fillna(0, totals_df.columns)
    )


def summarize_billed_ledger(
    ledger_df: DataFrame, charges_df: DataFrame, entries_df: DataFrame
) -> DataFrame:
    """Like :func:`summarize_ledger`, but with costs taken from the bills and manual entries."""
    overhead_df = charges_df.groupBy(*PERIOD_KEYS).agg(
        total(F.when(is_overhead(), billed_amount())).alias("overhead_cost")
    )
    totals_df = (
        ledger_totals(ledger_df).join(overhead_df, PERIOD_KEYS, "full").fillna(0)
    )
    return join_period_inputs(totals_df, entries_df)


def _with_profit_and_inventory(metrics_df: DataFrame) -> DataFrame:
    gross_revenue = F.col("revenue") + F.col("shipping_collected")
    profit = gross_revenue - F.col("cogs") - F.col("fulfilment_cost")
    return metrics_df.withColumns(
        {
            "gross_revenue": gross_revenue,
            "gross_profit": profit,
            "gross_margin": F.when(
                F.col("revenue") != 0, safe_divide(profit, gross_revenue)
            ),
            "ending_inventory": F.col("starting_inventory") - F.col("bars_sold"),
        }
    )


def _item_repeat_count(rules: Rules) -> Column:
    order_repeats = (
        F.col("charges") if rules.shipped_only else F.greatest("charges", F.lit(1))
    )
    return F.when(F.col("kind") == "order", order_repeats).otherwise(1)


@reusable
def _line_activity_columns() -> list[Column]:
    return [
        F.lit("order").alias("kind"),
        *map(F.col, ("order_id", "line_id", "source")),
        F.lit(1).alias("items"),
        F.lit(0).alias("charges"),
        *(expr.alias(name) for name, expr in ledger_measures().items()),
    ]


@reusable
def _derived_charge_columns() -> list[Column]:
    return [
        F.col("store_order_number"),
        classify_charge().alias("kind"),
        billed_amount().alias("billed"),
        F.when(is_overhead(), billed_amount()).alias("overhead"),
    ]


@reusable
def _charge_activity_columns() -> list[Column]:
    """Return activity columns built from a charge's derived columns and its sample ledger entry."""
    is_order_shipment = F.col("kind") == "order_shipment"
    is_sample = F.col("kind") == "sample"
    kind = (
        F.when(is_order_shipment, "order")
        .when(F.col(EXCLUDE_FLAG_COLUMN), "sendout")
        .otherwise(F.col("kind"))
    )
    return [
        kind.alias("kind"),
        F.when(is_order_shipment, F.col("store_order_number")).alias("order_id"),
        F.when(is_sample, F.col("source")).alias("source"),
        is_sample.cast("int").alias("items"),
        F.lit(1).alias("charges"),
        F.col("billed"),
        F.col("overhead"),
        F.col("total_shipping_cost").alias("parcel_cost"),
        *(
            F.when(is_sample, expr).alias(name)
            for name, expr in ledger_measures().items()
        ),
    ]
