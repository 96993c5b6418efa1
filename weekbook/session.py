"""Helpers for Spark session configuration, shared storage, checkpoints and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# The JVM does not JIT-compile methods above this size, which codegen exceeds when casting wide rows.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Performance tuning only: these settings do not affect job results.
SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    **_CODEGEN_SETTINGS,
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("weekbook").config(
        map=SPARK_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` to actions and streams started in the block, then restore the config."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def wide_row_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for jobs that cast and join full ledgers, for use with any session.

    Prefers a shuffled hash join over a sort-merge join when no build-side partition exceeds the
    session's advisory partition size.
    """
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return _CODEGEN_SETTINGS | {
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": advisory_size
    }


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which all executors must be able to access.

    If none is configured, local mode falls back to a temporary directory and other modes raise.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="weekbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    if output_dir:
        return str(output_dir).rstrip("/")
    return f"{get_shared_dir(spark)}/weekbook-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so stragglers don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
