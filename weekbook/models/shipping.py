"""Fit per-store shipping rates and estimate shipping costs for unbilled orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekbook.models.robust_line import fit_lines
from weekbook.operators.billing import deduplicate_priced_shipments
from weekbook.operators.skew import skew_aware_join
from weekbook.rules import ORDER_KEYS

# Per-store fits with fewer data points than this are unreliable.
MIN_POINTS = 20

# Orders first seen in every fifth week are held out as the test set.
HOLDOUT_MODULUS = 5


def fit_shipping_rates(charges_df: DataFrame) -> DataFrame:
    """Fit each store's base charge and per-pack charge, robust to occasional overcharges."""
    points_df = (
        deduplicate_priced_shipments(charges_df)
        .where(F.col("total_quantity") > 0)
        .withColumnsRenamed({"total_quantity": "x", "shipment_cost": "y"})
    )
    return (
        fit_lines(points_df, "store_id")
        .where((F.col("points") >= MIN_POINTS) & F.col("x_varies"))
        .select(
            "store_id",
            F.col("points").alias("shipments"),
            F.col("intercept").alias("base_charge"),
            F.col("slope").alias("per_pack"),
            "mean_abs_error",
        )
    )


def assign_splits(orders_df: DataFrame) -> DataFrame:
    """Return the orders in the ``train``, ``test`` and ``open`` splits, with any billed cost."""
    is_billed = F.col("shipment_cost") > 0
    split = (
        F.when(is_billed & (F.col("first_period") % HOLDOUT_MODULUS == 0), "test")
        .when(is_billed, "train")
        .when(F.col("status") == "open", "open")
    )
    cost = F.when(is_billed, F.col("shipment_cost"))
    splits_df = orders_df.select(
        *ORDER_KEYS, split.alias("role"), "quantity", cost.alias("actual_cost")
    )
    return splits_df.where(F.col("role").isNotNull())


def fit_order_costs(train_df: DataFrame) -> DataFrame:
    """Regress cost on pack quantity per store, plus a global fit with a null ``store_id``."""
    scopes = F.array(F.col("store_id").cast("string"), F.lit("all"))
    points_df = train_df.select(
        F.explode(scopes).alias("scope"),
        F.col("quantity").alias("x"),
        F.col("actual_cost").alias("y"),
    )
    return (
        fit_lines(points_df, "scope")
        .where((F.col("points") >= MIN_POINTS) | (F.col("scope") == "all"))
        .select(
            F.col("scope").try_cast("bigint").alias("store_id"), "intercept", "slope"
        )
    )


def estimate_order_costs(orders_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add ``predicted_cost``, falling back to the global fit for stores without their own."""
    global_fit = model_df.where(F.col("store_id").isNull()).first()
    intercept, slope = (
        F.coalesce(name, F.lit(global_fit[name] if global_fit else 0.0))
        for name in ("intercept", "slope")
    )
    cost = F.greatest(intercept + slope * F.col("quantity"), F.lit(0.0))
    return skew_aware_join(orders_df, model_df, ["store_id"], "left").select(
        *orders_df.columns, cost.alias("predicted_cost")
    )
