"""Versioned tables with atomic overwrite, append and upsert on plain files.

Each write is an ordinary Spark write to a new ``table_version=N`` directory, which becomes visible
only once its commit marker is written. An interrupted write therefore leaves the table unchanged,
an upsert writes only the changed rows, and committed data is never overwritten or deleted. A table
supports only one writer at a time.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weekbook.functions.amounts import or_zero
from weekbook.locations import Location
from weekbook.operators.skew import skew_aware_join

# Each upsert slows reads, so this many consecutive upserts at the same compaction level are merged
# into one at the next level. Only the upserted keys are rewritten; appended rows never are.
MAX_CHANGES = 64

# CSV writes nulls as empty fields, doubles quotes, and round-trips whitespace and line breaks.
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

_VERSION_COLUMN = "table_version"
_TOMBSTONE_COLUMN = "withdrawn"
_COMMIT_MARKER = "_committed.json"


@dataclass(frozen=True)
class _TableVersion:
    number: int
    change: str
    batch_id: int | None
    key: list[str]
    by_week: bool
    file_format: str
    schema: dict
    folds: int = 0
    first_folded: int | None = None

    @property
    def oldest_covered(self) -> int:
        """The oldest version number compacted into this one, or its own number if not compacted."""
        return self.first_folded or self.number


class StoredTable:
    """A versioned table stored in a directory. Reading requires only the path.

    Args:
        key: Non-null columns that :meth:`upsert` matches rows on. They need not be unique.
        by_week: Partition by ``period_no`` to enable partition pruning.
        file_format: ``parquet``, or ``csv`` for overwrite-only tables.
        gather: Shuffle rows by week before writing. Disabling this avoids the shuffle but produces
            more files, as each task writes one file per week in its partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        by_week: bool = False,
        file_format: str = "parquet",
        gather: bool = True,
    ):
        self._spark = spark
        self._folder = Location(spark, path)
        self.key = list(key)
        self.by_week = by_week
        self._file_format = file_format
        self._gather = gather
        self._markers: dict[int, _TableVersion] = {}

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._live_versions())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        live_versions = self._live_versions()
        if not live_versions:
            raise FileNotFoundError(f"no table at {self._folder.path}")
        rows = self._newest_rows(live_versions)
        if _TOMBSTONE_COLUMN in rows.columns:
            rows = rows.where(F.col(_TOMBSTONE_COLUMN).isNull())
        return rows.select(*StructType.fromJson(live_versions[-1].schema).names)

    def last_written(self) -> DataFrame:
        """Read only the rows of the last append or full write, without scanning other versions."""
        return self._scan(self._live_versions()[-1:]).drop(_VERSION_COLUMN)

    def replace(self, rows: DataFrame, gathered: bool = False) -> "StoredTable":
        """Overwrite the table. Set ``gathered`` if ``rows`` are already shuffled by week."""
        return self._write(rows, "full", gathered=gathered)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> "StoredTable":
        """Append rows, unless ``batch_id`` matches the last committed streaming batch."""
        live_versions = self._live_versions()
        if (
            live_versions
            and batch_id is not None
            and live_versions[-1].batch_id == batch_id
        ):
            return self
        return self._write(rows, "append" if live_versions else "full", batch_id)

    def upsert(self, rows: DataFrame, keys: DataFrame | None = None) -> "StoredTable":
        """Replace all stored rows for the keys in ``rows``, and delete any other given ``keys``."""
        if not self.key:
            raise ValueError("a table needs a key to be upserted")
        if not self.exists():
            return self.replace(rows)
        if keys is not None:
            tombstones = keys.select(*self.key, F.lit(True).alias(_TOMBSTONE_COLUMN))
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        return self._write(rows, "upsert")._fold_upserts()

    def compact(self) -> "StoredTable":
        """Compact all changes into one full version. Older versions remain only as history."""
        rows = self.read()
        latest = self._live_versions()[-1]
        table = StoredTable(
            self._spark,
            self._folder.path,
            latest.key,
            latest.by_week,
            latest.file_format,
        )
        return table._write(rows, "full", latest.batch_id)

    def _fold_upserts(self) -> "StoredTable":
        """Compact the last ``MAX_CHANGES`` versions if all are upserts at the same level."""
        candidates = self._live_versions()[-MAX_CHANGES:]
        oldest = candidates[0]
        if {(version.change, version.folds) for version in candidates} != {
            ("upsert", oldest.folds)
        }:
            return self
        columns = StructType.fromJson(candidates[-1].schema).names
        rows = self._newest_rows(candidates).select(*columns, _TOMBSTONE_COLUMN)
        self._write(
            rows, "upsert", folds=oldest.folds + 1, first_folded=oldest.oldest_covered
        )
        return self._fold_upserts()

    def _newest_rows(self, versions: Sequence[_TableVersion]) -> DataFrame:
        """Merge ``versions``, keeping the rows and tombstones not superseded by a later upsert."""
        upserts = [version for version in versions if version.change == "upsert"]
        if not upserts:
            return self._scan(versions)
        key = upserts[-1].key
        latest_by_key = (
            self._scan(upserts)
            .groupBy(*key)
            .agg(F.max(_VERSION_COLUMN).alias("newest"))
        )
        # Rows written in or after the last upsert cannot be superseded, so they skip the join.
        rows = self._scan(versions)
        is_older = F.col(_VERSION_COLUMN) < upserts[-1].number
        joined = skew_aware_join(rows.where(is_older), latest_by_key, key, "left")
        current_rows = joined.where(F.col(_VERSION_COLUMN) >= or_zero("newest")).drop(
            "newest"
        )
        return current_rows.unionByName(rows.where(~is_older))

    def _write(
        self,
        rows: DataFrame,
        change: str,
        batch_id: int | None = None,
        gathered: bool = False,
        **compaction_metadata: int,
    ) -> "StoredTable":
        version_number = max(self._numbers(), default=0) + 1
        writer = rows.write
        if self.by_week:
            output_rows = (
                rows.hint("rebalance", "period_no")
                if self._gather and not gathered
                else rows
            )
            writer = output_rows.write.partitionBy("period_no")
        writer.format(self._file_format).options(
            **_FORMAT_OPTIONS[self._file_format]
        ).save(f"{self._folder.path}/{_VERSION_COLUMN}={version_number}")
        schema = rows.drop(_TOMBSTONE_COLUMN).schema.jsonValue()
        layout = (self.key, self.by_week, self._file_format)
        version = _TableVersion(
            version_number, change, batch_id, *layout, schema, **compaction_metadata
        )
        self._folder.write_text(
            f"{_VERSION_COLUMN}={version_number}/{_COMMIT_MARKER}",
            json.dumps(asdict(version)),
        )
        return self

    def _numbers(self) -> list[int]:
        """List all version numbers, including uncommitted ones."""
        name_parts = (name.partition("=") for name in self._folder.names())
        return [
            int(number) for prefix, _, number in name_parts if prefix == _VERSION_COLUMN
        ]

    def _live_versions(self) -> list[_TableVersion]:
        """Return the last committed full version and the changes committed since, oldest first."""
        live_versions = []
        for version_number in sorted(self._numbers(), reverse=True):
            if live_versions and version_number >= live_versions[-1].oldest_covered:
                continue
            if version := self._finished(version_number):
                live_versions.append(version)
                if version.change == "full":
                    break
        return live_versions[::-1]

    def _finished(self, version_number: int) -> _TableVersion | None:
        """Load a version's commit marker, if any. Markers are immutable, so they are cached."""
        if version_number not in self._markers:
            if marker := self._folder.read_text(
                f"{_VERSION_COLUMN}={version_number}/{_COMMIT_MARKER}"
            ):
                self._markers[version_number] = _TableVersion(**json.loads(marker))
        return self._markers.get(version_number)

    def _scan(self, versions: Sequence[_TableVersion]) -> DataFrame:
        latest = versions[-1]
        schema = StructType.fromJson(latest.schema).add(_VERSION_COLUMN, "integer")
        if any(version.change == "upsert" for version in versions):
            schema.add(_TOMBSTONE_COLUMN, "boolean")
        return (
            self._spark.read.format(latest.file_format)
            .schema(schema)
            .options(basePath=self._folder.path, **_FORMAT_OPTIONS[latest.file_format])
            .load(
                [
                    f"{self._folder.path}/{_VERSION_COLUMN}={version.number}"
                    for version in versions
                ]
            )
        )


def save_table(rows: DataFrame, path: str, by_week: bool = False) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    return StoredTable(rows.sparkSession, path, by_week=by_week).replace(rows).read()


def save_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as CSV with a header and read them back with the same schema."""
    return StoredTable(rows.sparkSession, path, file_format="csv").replace(rows).read()


def prune_to_batch_weeks(
    rows: DataFrame, batch: DataFrame, weeks_around: int = 0
) -> DataFrame:
    """Filter to weeks within ``weeks_around`` of those in ``batch``, enabling partition pruning."""
    weeks = {
        week + offset
        for (week,) in batch.select("period_no").distinct().collect()
        for offset in range(-weeks_around, weeks_around + 1)
    }
    return rows.where(F.col("period_no").isin(sorted(weeks)))
