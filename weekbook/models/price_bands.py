"""Derive per-store price bands using k-means on log prices."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekbook.functions.amounts import total
from weekbook.functions.packs import classify_pack
from weekbook.operators.skew import skew_aware_join
from weekbook.rules import CURRENT_RULES, Rules
from weekbook.session import checkpoint

# A typical price for each pack type, in ascending order, used to seed the clusters.
INITIAL_CENTROIDS = {"bar": 4.5, "box": 30.0, "case": 300.0}
MAX_ITERATIONS = 50


def cluster_prices(
    lines_df: DataFrame,
    rules: Rules = CURRENT_RULES,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Summarize each store's price cluster per pack and count lines where the fixed bands disagree.

    Line items are pre-aggregated once to a count per distinct price. Each iteration is then a
    single aggregation over the stores that have not converged.
    """
    count = F.col("count")
    log_price = F.col("log_price")
    prices_df = checkpoint(
        lines_df.groupBy("store_id", F.col("lineitem_price").alias("price"))
        .count()
        .where(F.col("price") > 0)
        .withColumn("log_price", F.log("price"))
    )
    fixed_pack = classify_pack(F.col("price"), rules.line_bands)
    return (
        skew_aware_join(
            prices_df, _fit_centroids(prices_df, max_iterations), ["store_id"]
        )
        .withColumn("pack", _nearest_pack())
        .groupBy("store_id", "pack")
        .agg(
            F.exp(F.sum(log_price * count) / F.sum(count)).alias("centre_price"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            F.sum(count).alias("line_count"),
            total(F.when(~fixed_pack.eqNullSafe(F.col("pack")), count), "bigint").alias(
                "disagreeing_lines"
            ),
        )
    )


def _fit_centroids(prices_df: DataFrame, max_iterations: int) -> DataFrame:
    """Return each store's centroids (``centres``) as used in its final assignment step."""
    sizes, centroids = [], []
    for i, pack in enumerate(INITIAL_CENTROIDS):
        weight = F.when(F.col("pack") == pack, F.col("count"))
        mean = F.sum(F.col("log_price") * weight) / F.sum(weight)
        sizes.append(F.sum(weight))
        centroids.append(F.coalesce(mean, F.get("centres", i)))
    # One-dimensional clusters are intervals, so unchanged sizes mean no price was reassigned.
    is_converged = F.col("sizes").eqNullSafe(F.col("new_sizes"))

    initial_centroids = F.lit([math.log(price) for price in INITIAL_CENTROIDS.values()])
    active_df = prices_df.withColumns(
        {"centres": initial_centroids, "sizes": F.lit(None).cast("array<bigint>")}
    )
    converged_dfs = []
    for iteration in range(1, max_iterations + 1):
        updated_df = checkpoint(
            active_df.withColumn("pack", _nearest_pack())
            .groupBy("store_id", "centres", "sizes")
            .agg(
                F.array(*centroids).alias("new_centres"),
                F.array(*sizes).alias("new_sizes"),
            )
        )
        unconverged_df = updated_df.where(~is_converged).selectExpr(
            "store_id", "new_centres AS centres", "new_sizes AS sizes"
        )
        if iteration == max_iterations or unconverged_df.isEmpty():
            break
        converged_dfs.append(updated_df.where(is_converged))
        active_df = skew_aware_join(prices_df, unconverged_df, ["store_id"])
    return reduce(DataFrame.unionByName, converged_dfs, updated_df).select(
        "store_id", "centres"
    )


def _nearest_pack() -> Column:
    """Return the pack whose centroid is nearest the row's log price; ties go to the cheaper one."""
    distances = {
        pack: F.abs(F.col("log_price") - F.get("centres", i))
        for i, pack in enumerate(INITIAL_CENTROIDS)
    }
    min_distance = F.least(*distances.values())
    return F.coalesce(
        *(
            F.when(distance == min_distance, pack)
            for pack, distance in distances.items()
        )
    )
