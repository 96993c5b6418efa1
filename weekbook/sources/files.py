"""Read individual files by path into a DataFrame with the inbox table's schema."""

import posixpath
import re
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbook.locations import Location
from weekbook.rules import PERIOD_KEYS


class InputFile(NamedTuple):
    """An input file's inbox folder (which determines its type), path, store and period."""

    folder: str
    path: str
    store_id: int = 1
    period_no: int = 1


def read_files(spark: SparkSession, files: Sequence[InputFile]) -> DataFrame:
    """Return one inbox row per file, with ``file_id`` assigned in input order.

    A file that does not exist gets null ``file_bytes`` and is reported as missing downstream.
    """
    locations = [Location(spark, file.path) for file in files]
    uris = [unquote(location.uri).replace(":///", ":/") for location in locations]
    metadata = spark.createDataFrame(
        [
            (
                file_id,
                file.store_id,
                file.period_no,
                file.folder,
                posixpath.basename(uri),
                uri,
            )
            for file_id, (file, uri) in enumerate(zip(files, uris), 1)
        ],
        "file_id long, store_id long, period_no int, folder string, file_name string, path string",
    )
    # Spark treats every path as a glob pattern, so escape glob metacharacters.
    existing_paths = {
        re.sub(r"[][{}*?\\]", r"\\\g<0>", uri)
        for uri, location in zip(uris, locations)
        if location.is_file()
    }
    if not existing_paths:
        return metadata.drop("path").withColumn(
            "file_bytes", F.lit(None).cast("binary")
        )
    contents = spark.read.format("binaryFile").load(sorted(existing_paths))
    contents = contents.select("path", F.col("content").alias("file_bytes"))
    return metadata.join(contents, "path", "left").drop("path")


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest file (highest ``file_id``) for each store, period and folder."""
    latest = files.groupBy(*PERIOD_KEYS, "folder").agg(
        F.max("file_id").alias("file_id")
    )
    return files.join(latest.select("file_id"), "file_id", "left_semi")
