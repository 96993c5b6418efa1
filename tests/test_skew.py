"""Tests that skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, run_reference_query
from weekbook.jobs import JOBS
from weekbook.operators import skew

# Lower the size thresholds so that Spark plans small test data as it would large tables.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(autouse=True)
def large(configure):
    configure(LARGE_TABLE_CONF)


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500)
    return spark.range(30_000, numPartitions=8).select(
        "id", key.alias("key"), F.xxhash64("id").alias("value")
    )


def get_executed_plan(df: DataFrame, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_skew_aware_join_splits_hot_key_unlike_plain_join(rows, capsys):
    counts = rows.groupBy("key").count()
    plain_df = rows.join(counts, "key")
    skew_aware_df = skew.skew_aware_join(rows, counts, ["key"])
    assert "skew=true" not in get_executed_plan(plain_df, capsys)
    assert "skew=true" in get_executed_plan(skew_aware_df, capsys)
    assert_same_rows(skew_aware_df, plain_df)


def test_chunk_size_is_bounded_and_chunked_join_matches_plain_join(spark, rows):
    left = spark.createDataFrame(
        zip([0, 0, 7, -1, None], "abcde"), "key long, name string"
    )
    right = rows.union(rows.where("id < 9"))
    chunks = skew.collect_chunks(right, ["key"])
    assert chunks.agg(F.max(F.size(skew.CHUNK_COLUMN))).first() == (
        skew.MAX_CHUNK_ROWS,
    )
    joined = skew.explode_chunks(
        skew.skew_aware_join(left, chunks, ["key"], "left"), "key", "name"
    )
    assert_same_rows(joined, left.join(right, "key", "left"))


def test_blockwise_aggregates_match_single_window(rows):
    blocks = skew.assign_range_blocks(rows, "key", "id")
    assert blocks.where("key = 0").select(skew.BLOCK_COLUMN).distinct().count() > 1

    amount = F.col("value") % 100
    key_window = Window.partitionBy("key")
    assert_same_rows(
        skew.add_running_sum(blocks, ["key"], ["id"], amount).select(
            "id", "running", "overall"
        ),
        rows.select(
            "id",
            F.sum(amount).over(key_window.orderBy("id")).alias("running"),
            F.sum(amount).over(key_window).alias("overall"),
        ),
    )
    preceding_window = key_window.orderBy("id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    assert_same_rows(
        skew.add_preceding_max(blocks, ["key"], ["id"], F.col("value")).select(
            "id", "earlier"
        ),
        rows.select("id", F.max("value").over(preceding_window).alias("earlier")),
    )


@pytest.mark.parametrize(
    "job",
    [
        "master_ledger",
        "allocate_period_costs",
        "audit_order_sample",
        "orphan_shipments",
    ],
)
def test_jobs_match_reference_when_groups_span_partitions(spark, awkward_dir, job):
    assert_same_rows(
        JOBS[job](spark, awkward_dir), run_reference_query(job, awkward_dir)
    )
