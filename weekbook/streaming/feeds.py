"""Helpers for reading tables as streams and updating stored results in micro-batches."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbook.locations import Location
from weekbook.operators.skew import filter_by_keys
from weekbook.sinks.tables import StoredTable, prune_to_batch_weeks
from weekbook.sources.layouts import TableSchema

MAX_FILES_PER_TRIGGER = 1_000

BATCH_ID_COLUMN = "batch_id"

# By default Spark ignores files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_table_stream(
    spark: SparkSession, data_dir: str, table_schema: TableSchema, files_per_batch: int
) -> DataFrame:
    """Read a table's Parquet files as a stream of typed rows."""
    path = table_schema.path(data_dir)
    if not Location(spark, path).is_folder():
        # The file stream source accepts a single file only as a glob pattern.
        parent, _, filename = path.rpartition("/")
        path = f"{parent}/{{{filename}}}"
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return table_schema.typed(reader.schema(table_schema.schema).parquet(path))


def union_streams(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Union two streams by column name, filling missing columns with nulls.

    A single stream has one micro-batch sequence, so a restart cannot leave the sources out of sync.
    """
    return left_df.unionByName(right_df, allowMissingColumns=True)


def process_available_batches(
    stream_df: DataFrame,
    job_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Run ``process_batch`` on all available data, checkpointing under ``job_dir``.

    The last micro-batch is replayed after an interruption, so ``process_batch`` must be idempotent.
    """
    (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{job_dir}/progress")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store within this context, for state that grows with the order count."""
    previous_provider = spark.conf.get(_STATE_STORE_PROVIDER_KEY)
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE_PROVIDER_KEY, previous_provider)


def append_and_load_history(
    history_table: StoredTable,
    batch_df: DataFrame,
    batch_id: int,
    weeks_around: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Append a micro-batch to ``history_table`` and return the affected keys and their history.

    A new row may update a result of any age, so history is stored in a table, where it uses no
    executor memory. If the table is partitioned by week, only the partitions within
    ``weeks_around`` of the batch's weeks are read.
    """
    history_table.append(
        batch_df.withColumn(BATCH_ID_COLUMN, F.lit(batch_id).cast("bigint")), batch_id
    )
    history_df = history_table.read()
    appended_df = history_table.last_written().where(F.col(BATCH_ID_COLUMN) == batch_id)
    if history_table.by_week:
        history_df = prune_to_batch_weeks(history_df, appended_df, weeks_around)
    affected_keys_df = appended_df.select(*history_table.key).distinct()
    if batch_id > 0:
        # Every row of the current batch has an affected key, so only earlier rows need the join.
        previous_df = history_df.where(F.col(BATCH_ID_COLUMN) != batch_id)
        history_df = filter_by_keys(
            previous_df, affected_keys_df, history_table.key
        ).unionByName(appended_df)
    return affected_keys_df, history_df
