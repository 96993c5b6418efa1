"""Warehouse billing audits: reconcile billed and booked amounts and detect anomalous charges."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekbook.functions.amounts import or_zero, safe_divide, total
from weekbook.functions.cells import text, trimmed
from weekbook.functions.charges import (
    FEES,
    billed_amount,
    is_order_shipment,
    is_overhead,
    is_shipment,
    shipment_cost,
)
from weekbook.functions.labels import NOT_AVAILABLE
from weekbook.functions.packs import total_cogs
from weekbook.operators.inputs import coerce_period_inputs
from weekbook.operators.skew import (
    BLOCK_COLUMN,
    filter_by_keys,
    skew_aware_join,
    add_running_sum,
)
from weekbook.operators.summary import booked, booked_overhead, booked_shipment_cost
from weekbook.rules import CURRENT_RULES, ORDER_KEYS, PERIOD_KEYS, Rules
from weekbook.session import checkpoint

# Outlier thresholds: minimum peer group size, and excess over the median in MADs and in currency.
MIN_PEER_GROUP_SIZE = 10
OUTLIER_DEVIATIONS = 6
OUTLIER_MARGIN = Decimal("1.00")

# The relative rank error of the approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def overhead_by_fee(charges: DataFrame) -> DataFrame:
    """Aggregate non-shipment charges by period, charge type and fee."""
    charge_type = F.coalesce(text(F.col("charge_type")), F.lit(NOT_AVAILABLE))
    return (
        charges.where(is_overhead())
        .withColumn("charge_type", charge_type)
        .unpivot([*PERIOD_KEYS, "charge_type"], list(FEES), "fee", "amount")
        .where(F.col("amount").isNotNull())
        .groupBy(*PERIOD_KEYS, "charge_type", "fee")
        .agg(F.count("*").alias("charges"), total("amount").alias("amount"))
    )


def indirect_cost_pools(charges: DataFrame, entries: DataFrame) -> DataFrame:
    """Sum each period's indirect costs (overhead and the payment processing fee) as ``pool``."""
    overhead = charges.where(is_overhead()).select(
        *PERIOD_KEYS, billed_amount().alias("cost")
    )
    fees = coerce_period_inputs(entries).select(
        *PERIOD_KEYS, F.col("payment_processing_fee").alias("cost")
    )
    return (
        overhead.unionByName(fees)
        .groupBy(*PERIOD_KEYS)
        .agg(total("cost").alias("pool"))
    )


def latest_revisions(corrections: DataFrame) -> DataFrame:
    """Return the latest revision number of each reissued bill."""
    return corrections.groupBy(*PERIOD_KEYS).agg(F.max("revision").alias("revision"))


def revision_changes(charges: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the charges changed by each bill's latest revision, with the effect on its total.

    A charge is ``added``, ``removed``, ``repriced`` if any of its fees differs, or ``reprinted`` if
    only its number of copies differs. Billed amounts are per copy.
    """
    latest = latest_revisions(corrections)

    def aggregate_by_charge(bill: DataFrame, suffix: str) -> DataFrame:
        return bill.groupBy(*PERIOD_KEYS, "charge_id").agg(
            F.array(*(F.max(or_zero(fee)) for fee in FEES)).alias(f"fees_{suffix}"),
            F.max(billed_amount()).alias(f"billed_{suffix}"),
            F.count("*").alias(f"copies_{suffix}"),
        )

    original = aggregate_by_charge(
        filter_by_keys(charges, latest, PERIOD_KEYS), "before"
    )
    revised = aggregate_by_charge(
        filter_by_keys(corrections, latest, [*PERIOD_KEYS, "revision"]), "after"
    )
    copies_before = F.col("copies_before")
    copies_after = F.col("copies_after")
    change_type = (
        F.when(copies_before == 0, "added")
        .when(copies_after == 0, "removed")
        .when(F.col("fees_before") != F.col("fees_after"), "repriced")
        .when(copies_before != copies_after, "reprinted")
    )
    difference = (
        or_zero("billed_after") * copies_after
        - or_zero("billed_before") * copies_before
    )
    return (
        original.join(revised, [*PERIOD_KEYS, "charge_id"], "full")
        .fillna(0, ["copies_before", "copies_after"])
        .withColumns({"difference": difference, "change": change_type})
        .where(F.col("change").isNotNull())
        .drop("fees_before", "fees_after")
    )


def charge_coverage(activity: DataFrame) -> DataFrame:
    """Compare the amount billed with the amount booked in the summary, per period and category."""
    bucket = (
        F.when(F.col("kind") != "order", F.col("kind"))
        .when(F.col("items") > 0, "matched")
        .otherwise("orphan")
    )
    return (
        activity.where(F.col("charges") > 0)
        .groupBy(*PERIOD_KEYS, bucket.alias("bucket"))
        .agg(
            F.sum("charges").alias("charges"),
            total("billed").alias("billed"),
            (booked_shipment_cost() + booked_overhead()).alias("booked"),
        )
    )


def fanout_overstatement(activity: DataFrame) -> DataFrame:
    """Compute per period how much join fan-out of lines and shipments inflates the master ledger."""
    extra_item_copies = F.col("item_repeats") - 1
    extra_cost_copies = F.col("cost_repeats") - 1
    return (
        activity.where(F.col("items") > 0)
        .groupBy(*PERIOD_KEYS)
        .agg(
            F.sum(F.col("items") * extra_item_copies).alias("extra_rows"),
            total(F.col("revenue") * extra_item_copies).alias("extra_revenue"),
            total(F.col("bars_sold") * extra_item_copies).alias("extra_bars"),
            total(F.col("parcel_cost") * extra_cost_copies).alias(
                "extra_shipment_cost"
            ),
        )
    )


def giveaway_costs(activity: DataFrame, rules: Rules = CURRENT_RULES) -> DataFrame:
    """Compute per-period costs of free samples and send-outs. Send-out bars remain in inventory."""

    def value_if_kind(kind: str, name: str) -> Column:
        return F.when(F.col("kind") == kind, F.col(name))

    sample_bars = total(value_if_kind("sample", "bars_sold"))
    sample_cost = total_cogs(sample_bars, rules) + total(
        value_if_kind("sample", "parcel_cost")
    )
    return (
        activity.groupBy(*PERIOD_KEYS)
        .agg(
            total(value_if_kind("sample", "items"), "bigint").alias("samples"),
            sample_bars.alias("sample_bars"),
            sample_cost.alias("sample_cost"),
            total(value_if_kind("sendout", "items"), "bigint").alias("sendouts"),
            total("sendout_bars").alias("sendout_bars"),
            total(value_if_kind("sendout", "parcel_cost")).alias("sendout_cost"),
            *booked("revenue"),
        )
        .where(F.col("samples") + F.col("sendouts") > 0)
        .withColumn(
            "cost_share",
            safe_divide(F.col("sample_cost") + F.col("sendout_cost"), "revenue"),
        )
        .drop("revenue")
    )


def find_duplicate_charges(charges: DataFrame) -> DataFrame:
    """Return the shipments billed more than once, with the amount beyond the first charge."""
    shipment_keys = ["store_id", "order_code"]
    total_billed = total(F.col("cost") * F.col("count"))
    return (
        charges.where(is_shipment() & F.col("order_code").isNotNull())
        .groupBy(
            *shipment_keys,
            "charge_id",
            "period_no",
            or_zero(shipment_cost()).alias("cost"),
        )
        .count()
        .groupBy(*shipment_keys)
        .agg(
            F.sum("count").alias("times_billed"),
            F.count("*").alias("distinct_charges"),
            F.min("period_no").alias("first_period"),
            F.max("period_no").alias("last_period"),
            total_billed.alias("billed"),
            (total_billed - F.min_by("cost", "charge_id")).alias("overbilled"),
        )
        .where(F.col("times_billed") > 1)
    )


def orphan_shipments(lines: DataFrame, charges: DataFrame) -> DataFrame:
    """Return shipments with no matching order in their period's export, with the likely reason."""

    def normalize_order_name(column_name: str) -> Column:
        return F.regexp_replace(trimmed(column_name), "^#", "").alias("bare_name")

    exported_orders = checkpoint(
        lines.where(F.col("order_name").isNotNull())
        .select(*PERIOD_KEYS, "order_name")
        .distinct()
    )
    exact_lookup = exported_orders.groupBy(*ORDER_KEYS).agg(
        F.min("period_no").alias("exact_period")
    )
    normalized_lookup = exported_orders.groupBy(
        "store_id", normalize_order_name("order_name")
    ).agg(F.min("period_no").alias("loose_period"))
    shipments = charges.where(is_order_shipment()).select(
        *PERIOD_KEYS,
        F.col("store_order_number").alias("order_name"),
        "charge_id",
        shipment_cost().alias("shipment_cost"),
    )
    orphans = (
        skew_aware_join(
            shipments, exported_orders, [*PERIOD_KEYS, "order_name"], "left_anti"
        )
        .groupBy(
            *PERIOD_KEYS,
            "order_name",
            normalize_order_name("order_name"),
            "charge_id",
            "shipment_cost",
        )
        .agg(F.count("*").alias("copies"))
    )
    enriched_orphans = skew_aware_join(
        skew_aware_join(orphans, exact_lookup, ORDER_KEYS, "left"),
        normalized_lookup,
        ["store_id", "bare_name"],
        "left",
    )
    reason = (
        F.when(F.col("exact_period").isNotNull(), "other_period")
        .when(F.col("loose_period").isNotNull(), "misspelt")
        .otherwise("unknown")
    )
    return enriched_orphans.select(
        "charge_id",
        *PERIOD_KEYS,
        F.col("order_name").alias("store_order_number"),
        "copies",
        "shipment_cost",
        reason.alias("reason"),
        F.coalesce("exact_period", "loose_period").alias("order_period"),
    )


def deduplicate_priced_shipments(charges: DataFrame) -> DataFrame:
    """Deduplicate shipments by ``charge_id`` and drop those with a null cost or quantity."""
    return (
        charges.where(is_shipment())
        .select(
            "charge_id",
            *PERIOD_KEYS,
            "total_quantity",
            shipment_cost().alias("shipment_cost"),
        )
        .dropDuplicates(["charge_id"])
        .dropna(subset=["total_quantity", "shipment_cost"])
    )


def shipment_cost_outliers(charges: DataFrame) -> DataFrame:
    """Flag high-cost shipments per store and quantity, using median absolute deviation (MAD)."""
    peer_keys = ["store_id", "total_quantity"]
    shipments = checkpoint(deduplicate_priced_shipments(charges))
    cost_counts = checkpoint(shipments.groupBy(*peer_keys, "shipment_cost").count())
    medians = checkpoint(
        exact_median(cost_counts, peer_keys, "shipment_cost")
        .withColumnsRenamed({"median": "median_cost", "count": "peers"})
        .where(F.col("peers") >= MIN_PEER_GROUP_SIZE)
    )
    excess = F.col("shipment_cost") - F.col("median_cost")
    abs_deviations = skew_aware_join(cost_counts, medians, peer_keys).withColumn(
        "distance", F.abs(excess)
    )
    peer_stats = exact_median(
        abs_deviations, [*peer_keys, "median_cost"], "distance"
    ).withColumnsRenamed({"median": "deviation", "count": "peers"})
    return (
        skew_aware_join(shipments, peer_stats, peer_keys)
        .where(
            excess
            > F.greatest(F.col("deviation") * OUTLIER_DEVIATIONS, F.lit(OUTLIER_MARGIN))
        )
        .select(*shipments.columns, "peers", "median_cost", "deviation")
    )


def exact_median(
    value_counts: DataFrame, group_keys: Sequence[str], value_column: str
) -> DataFrame:
    """Compute each group's ``count`` and exact ``median`` from the ``count`` of each value.

    Values are ranked in blocks of one currency unit, so no task holds all of a group's values.
    """
    ranked = add_running_sum(
        value_counts.withColumn(BLOCK_COLUMN, F.floor(value_column)),
        group_keys,
        [value_column],
        F.col("count"),
    )
    twice_rank = 2 * F.col("running")
    group_size = F.col("overall")
    lower = F.min(F.when(twice_rank >= group_size, F.col(value_column)))
    upper = F.min(F.when(twice_rank > group_size, F.col(value_column)))
    return ranked.groupBy(*group_keys).agg(
        F.max(group_size).alias("count"),
        ((lower + upper) * Decimal("0.5")).alias("median"),
    )


def shipment_cost_quantiles(charges: DataFrame) -> DataFrame:
    """Approximate shipment cost quantiles per store and overall, using mergeable sketches."""
    quantiles = F.percentile_approx("cost", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        charges.where(is_shipment())
        .select("store_id", shipment_cost().cast("double").alias("cost"))
        .rollup("store_id")
        .agg(
            F.when(F.grouping("store_id") == 0, "store")
            .otherwise("all")
            .alias("grain"),
            F.count("cost").alias("shipments"),
            F.min("cost").alias("lowest"),
            quantiles.alias("quantiles"),
            F.max("cost").alias("highest"),
        )
        .where(F.col("shipments") > 0)
        .select(
            "grain",
            "store_id",
            "shipments",
            "lowest",
            *(
                F.get("quantiles", i).alias(name)
                for i, name in enumerate(("p50", "p90", "p99"))
            ),
            "highest",
        )
    )
