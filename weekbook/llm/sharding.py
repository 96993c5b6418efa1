"""Splits ordered rows into contiguous, size-balanced shards using only built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekbook.llm.frames import (
    materialize,
    columns_by_name,
    unwrap_row,
    integer_divide,
    wrap_row,
)


def stored_size(text: Column | str = "text") -> Column:
    """Return the UTF-8 byte length of a text plus one for its separator, or 1 for a null text."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    shards: int = 16,
    order_by: Sequence[Column | str] = ("doc_id",),
    size: Column | None = None,
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard``, and consecutive zero-based ``slot`` within it.

    The cumulative size of the sorted rows is split into equal byte ranges, and each row is assigned
    to the range containing its midpoint. Each shard is therefore within one row of the target size,
    and a shard next to a row larger than that target may be empty. ``size`` defaults to
    :func:`stored_size` and is clamped to a minimum of 1.

    Nulls sort first and ties are broken by size. Duplicate rows each get their own slot, and any
    number of identical texts may be split across shards. Empty input produces empty output. Other
    columns are preserved unless their names collide with those above.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    size = F.greatest(stored_size() if size is None else size, F.lit(1)).cast("long")
    rows = wrap_row(docs, key=F.struct(F.struct(*order_by), size), size=size)
    doubled_midpoint = (2 * F.col("size_before") + F.col("size")).cast("decimal(20, 0)")
    sharded = with_prefix_sums(rows).withColumn(
        "shard",
        integer_divide(doubled_midpoint * shards, 2 * F.col("total_size")).cast("int"),
    )
    shard_starts = sharded.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    return unwrap_row(
        sharded.join(F.broadcast(shard_starts), "shard"),
        **columns_by_name("size", "shard"),
        slot=F.col("rank") - F.col("first_rank"),
    )


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> DataFrame:
    """Write one Parquet file per shard, sorted by slot, and return the data read back from disk.

    ``path`` must not exist yet. Each shard is written by a single task, so choose ``shards`` based
    on the target file size.
    """
    sharded = assign_shards(docs, shards).repartitionById(shards, "shard")
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def with_prefix_sums(rows: DataFrame) -> DataFrame:
    """Add ``rank``, ``size_before`` (count and size of earlier rows by ``key``) and ``total_size``.

    Rows are range-partitioned by ``key``, with the source partition id spreading out equal keys.
    Each task computes running sums for one partition and adds the totals of the preceding
    partitions, which take one row each. Range boundaries come from sampling, so the partitioned
    data is materialized to ensure that both downstream branches see the same partitions.
    """
    partitioned = materialize(
        rows.withColumn("origin", F.spark_partition_id())
        .repartitionByRange("key", "origin")
        .withColumn("part", F.spark_partition_id())
    )
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    global_window = Window.partitionBy(F.lit(0))
    partition_window = global_window.orderBy("part").rowsBetween(*running_frame)
    partition_offsets = (
        partitioned.groupBy("part")
        .agg(F.count("*").alias("rows"), F.sum("size").alias("size"))
        .select(
            "part",
            (F.sum("rows").over(partition_window) - F.col("rows")).alias("rank"),
            (F.sum("size").over(partition_window) - F.col("size")).alias("size_before"),
            F.sum("size").over(global_window).alias("total_size"),
        )
    )
    row_window = Window.partitionBy("part").orderBy("key").rowsBetween(*running_frame)
    local_size_before = F.sum("size").over(row_window) - F.col("size")
    prefix_sums = {
        "rank": F.col("rank") + F.count("*").over(row_window) - 1,
        "size_before": F.col("size_before") + local_size_before,
    }
    return (
        partitioned.join(F.broadcast(partition_offsets), "part")
        .withColumns(prefix_sums)
        .drop("origin", "part")
    )
