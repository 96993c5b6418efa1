"""Skew-resistant joins and running aggregates for data with hot keys.

Plain aggregations need no special handling, since Spark partially aggregates a hot key before the
shuffle. Skew affects operations that colocate a key's rows: row-level joins and ordered windows.
"""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekbook.functions.amounts import or_zero
from weekbook.session import checkpoint

MAX_CHUNK_ROWS = 1024

BLOCK_COLUMN = "block"
CHUNK_COLUMN = "chunk"

# Controls which rows are shuffled before their chunks are exploded.
RepartitionMode = Literal["all", "long", "none"]


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per key, allowing Spark to split skewed partitions.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle, which an aggregate on the same keys does not. Also joining on the key hash forces one.
    """
    left_df, right_df = (
        side_df.withColumn("key_hash", F.hash(*join_keys))
        for side_df in (df, lookup_df)
    )
    return left_df.join(right_df, [*join_keys, "key_hash"], how).drop("key_hash")


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` using :func:`skew_aware_join`, preserving column order."""
    return skew_aware_join(
        df, keys_df.select(*join_keys), join_keys, "left_semi"
    ).select(*df.columns)


def collect_chunks(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Collect each key's rows into bounded-size ``chunk`` arrays ahead of a many-to-many join.

    The join then emits one row per chunk rather than per match, and :func:`explode_chunks` controls
    where the fan-out happens. Sorting within partitions keeps chunks deterministic on task retries.
    """
    value_cols = [name for name in df.columns if name not in join_keys]
    row_id = F.monotonically_increasing_id()
    return (
        df.sortWithinPartitions(*join_keys, *value_cols)
        .withColumn("chunk_no", F.call_function("div", row_id, F.lit(MAX_CHUNK_ROWS)))
        .groupBy(*join_keys, "chunk_no")
        .agg(F.collect_list(F.struct(*value_cols)).alias(CHUNK_COLUMN))
        .drop("chunk_no")
    )


def explode_chunks(
    df: DataFrame, partition_col: str, id_col: str, mode: RepartitionMode = "all"
) -> DataFrame:
    """Explode ``chunk`` into one row per element, keeping rows that have no chunk.

    In ``all`` mode, rows are rebalanced by ``partition_col`` to suit a partitioned write, with a
    salt that spreads rows with longer chunks across more tasks. ``long`` mode shuffles only rows
    with long chunks, which still spreads those out. ``none`` skips the shuffle, for callers that
    repartition the result anyway.
    """
    chunk_size = F.greatest(F.array_size(CHUNK_COLUMN), F.lit(1))
    salt = F.pmod(
        F.hash(id_col, F.get(CHUNK_COLUMN, 0)), F.ceil(chunk_size * chunk_size / 256)
    )
    salted_df = df.withColumn("way", salt)
    has_zero_salt = F.col("way") == 0
    if mode == "all":
        salted_df = salted_df.hint("rebalance", partition_col, "way")
    elif mode == "long":
        salted_df = salted_df.where(has_zero_salt).union(
            salted_df.where(~has_zero_salt).hint("rebalance", partition_col, "way")
        )
    return salted_df.select("*", F.inline_outer(CHUNK_COLUMN)).drop(CHUNK_COLUMN, "way")


def assign_range_blocks(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition by ``order_by`` into similar-sized blocks and add the partition ID as ``block``.

    Range boundaries are sampled, so the result is checkpointed to give every reader the same blocks.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(
            BLOCK_COLUMN, F.spark_partition_id()
        )
    )


def add_running_sum(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    amount: Column,
) -> DataFrame:
    """Add ``running``, the group's inclusive cumulative sum, and ``overall``, the group's total.

    ``df`` must have a ``block`` column that is non-decreasing along ``order_by``. Each task needs
    only one block and the total of the preceding blocks, never the whole group.
    """
    joined_df, sum_within_block = _aggregate_preceding_rows(
        df, group_keys, order_by, F.sum, amount
    )
    running_sum = or_zero("carried") + or_zero(sum_within_block) + amount
    return joined_df.withColumn("running", running_sum).drop("carried")


def add_preceding_max(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
) -> DataFrame:
    """Add ``earlier``, the maximum ``value`` over the group's preceding rows (null for the first).

    Computed per block, like :func:`add_running_sum`.
    """
    joined_df, max_within_block = _aggregate_preceding_rows(
        df, group_keys, order_by, F.max, value
    )
    return joined_df.withColumn(
        "earlier", F.greatest("carried", max_within_block)
    ).drop("carried", "overall")


def _aggregate_preceding_rows(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column | str], Column],
    value: Column,
) -> tuple[DataFrame, Column]:
    """Return ``df`` with block-level aggregates, and an aggregate over preceding rows in the block.

    The added columns are ``carried``, over the preceding blocks, and ``overall``, over the group.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_blocks_window = (
        Window.partitionBy(*group_keys)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(*preceding_frame)
    )
    preceding_rows_window = (
        Window.partitionBy(*group_keys, BLOCK_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )
    block_aggs_df = (
        df.groupBy(*group_keys, BLOCK_COLUMN)
        .agg(agg_func(value).alias("folded"))
        .select(
            *group_keys,
            BLOCK_COLUMN,
            agg_func("folded").over(preceding_blocks_window).alias("carried"),
            agg_func("folded").over(Window.partitionBy(*group_keys)).alias("overall"),
        )
    )
    return df.join(block_aggs_df, [*group_keys, BLOCK_COLUMN]), agg_func(value).over(
        preceding_rows_window
    )
