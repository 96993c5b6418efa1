"""Load the input tables in a data directory as typed DataFrames."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from weekbook.rules import PERIOD_KEYS
from weekbook.sources import layouts


@dataclass(frozen=True)
class Archive:
    """Report workbooks normalized into file, sheet and row tables.

    Attributes:
        files: ``report_id``, ``store_id``, ``file_name``.
        sheets: ``sheet_id`` (ascending in sheet order), ``report_id``, ``sheet_name``, ``headings``.
        rows: ``row_id`` (ascending in row order), ``sheet_id``, ``cells``.
    """

    files: DataFrame
    sheets: DataFrame
    rows: DataFrame


class InputTables:
    """Lazy access to the Parquet tables in ``data_dir``; a job opens only those it uses."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def raw(self, table: layouts.TableSchema) -> DataFrame:
        """Read a table as stored, without parsing its string columns."""
        return self._spark.read.parquet(table.path(self._data_dir))

    def typed(self, table: layouts.TableSchema) -> DataFrame:
        """Read a table, parsing missing values as nulls and numbers as decimals."""
        return table.typed(self.raw(table))

    @cached_property
    def lines(self) -> DataFrame:
        """One row per line item of an order export."""
        return self.typed(layouts.ORDER_LINES)

    @cached_property
    def charges(self) -> DataFrame:
        """One row per event on a warehouse bill."""
        return self.typed(layouts.WAREHOUSE_CHARGES)

    @cached_property
    def periods(self) -> DataFrame:
        """The distinct periods that have at least one order line or charge."""
        return (
            self.lines.select(*PERIOD_KEYS)
            .union(self.charges.select(*PERIOD_KEYS))
            .distinct()
        )

    @cached_property
    def corrections(self) -> DataFrame:
        """Charges from reissued bills, versioned by ``revision``."""
        return self.typed(layouts.CORRECTED_CHARGES)

    @cached_property
    def verdicts(self) -> DataFrame:
        """Manual labels indicating whether a sample was stock for the sales team."""
        return self.typed(layouts.SAMPLE_REVIEWS)

    @cached_property
    def entries(self) -> DataFrame:
        """One row per manual submission of a period's inputs by a store owner."""
        return self.typed(layouts.PERIOD_INPUTS)

    def inbox(self, *folders: str) -> DataFrame:
        """Return the inbox files with their binary content, optionally filtered to ``folders``."""
        files = self.typed(layouts.INBOX_FILES)
        return files.where(files.folder.isin(*folders)) if folders else files

    @cached_property
    def saved_ledger(self) -> DataFrame:
        """Ledgers from earlier periods, in either the legacy or the current schema."""
        return self.typed(layouts.SAVED_LEDGER).withColumnRenamed(
            "order_source", "source"
        )

    @cached_property
    def saved_summaries(self) -> DataFrame:
        """Period summaries that accompany the saved ledgers."""
        return self.typed(layouts.SAVED_SUMMARIES)

    @cached_property
    def archive(self) -> Archive:
        """Archived report workbooks as file, sheet and row tables."""
        return Archive(
            self.typed(layouts.REPORT_FILES),
            self.typed(layouts.REPORT_SHEETS),
            self.typed(layouts.REPORT_ROWS),
        )

    @cached_property
    def typed_statements(self) -> DataFrame:
        """Weekly statement lines entered manually by store owners, with free-text labels."""
        return self.typed(layouts.TYPED_STATEMENTS)

    @cached_property
    def label_reviews(self) -> DataFrame:
        """A bookkeeper's metric labels for a subset of the manually entered statement lines."""
        return self.typed(layouts.LABEL_REVIEWS)
