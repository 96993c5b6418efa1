"""Decode incoming CSV and XLSX files into blocks of rows with string cells.

This is the only ingestion step that Spark cannot do natively: it has no spreadsheet reader, and
its CSV reader supports neither binary columns nor files with differing schemas. Files are decoded
in parallel, one at a time per task. Rows are streamed out in blocks, which are then shuffled
across the cluster, so neither task memory nor downstream parallelism depends on a file's row count.
"""

import csv
import io
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import chain, islice
from xml.etree.ElementTree import ParseError
from zipfile import BadZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from weekbook.sources.xlsx import RowCells, Workbook

ORDERS = "orders"
BILLING = "billing"
REPORTS = "reports"

# Expected file format for each inbox folder.
INBOX_FORMATS = {ORDERS: "csv", BILLING: "xlsx", REPORTS: "xlsx"}

ROWS_PER_BLOCK = 1_000

FILE_COLUMNS = ["file_id", "store_id", "period_no", "folder", "file_name"]

_BLOCK_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "store_id": pa.int64(),
        "period_no": pa.int32(),
        "folder": pa.string(),
        "file_name": pa.string(),
        "problem": pa.string(),
        "sheet_no": pa.int32(),
        "sheet_name": pa.string(),
        "headings": pa.list_(pa.string()),
        "rows_before": pa.int64(),
        "rows": pa.list_(pa.list_(pa.string())),
    }
)

# Exceptions raised by malformed text or XML and by corrupt or encrypted zip archives.
_DECODE_ERRORS = (
    ValueError,
    LookupError,
    OverflowError,
    EOFError,
    OSError,
    RuntimeError,
    csv.Error,
    zlib.error,
    BadZipFile,
    ParseError,
)


def decode_files(
    files: DataFrame,
    formats: Mapping[str, str] = INBOX_FORMATS,
    top_rows: int | None = None,
) -> DataFrame:
    """Return one row per block of each sheet, or one row with the ``problem`` for a failed file.

    Each block contains its sheet's ``headings`` and a chunk of data ``rows`` starting at offset
    ``rows_before``. Every sheet has at least one block, and a CSV file counts as a single sheet.
    ``top_rows`` limits the rows returned per sheet; the whole file is still read and validated.
    """
    # Repartition first: decoding a file costs far more than shuffling it, and one Parquet row
    # group can hold thousands of files.
    repartitioned = files.select(*FILE_COLUMNS, "file_bytes").repartition("file_id")
    decoded = repartitioned.mapInArrow(
        partial(_decode_partition, formats, top_rows), from_arrow_schema(_BLOCK_SCHEMA)
    )
    # Corruption may only surface at the end of a file. The decoder then emits a tombstone for each
    # block already emitted, and both are dropped here, reusing the shuffle that distributes blocks.
    key_count = F.count("*").over(
        Window.partitionBy("file_id", "sheet_no", "rows_before")
    )
    return (
        decoded.withColumn("twins", key_count).where(F.col("twins") == 1).drop("twins")
    )


def csv_records(content: bytes) -> Iterator[RowCells]:
    """Yield the header and records of a UTF-8 CSV file, skipping blank lines."""
    csv.field_size_limit(2**31 - 1)
    lines = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", newline="")
    num_columns = 0
    # Append a sentinel newline: it parses as a blank line unless a quote was left unclosed.
    for record in csv.reader(chain(lines, "\n")):
        if record:
            num_columns = num_columns or len(record)
            if len(record) > num_columns:
                raise ValueError("a record has more fields than the header")
            yield record
    if record or not num_columns:
        raise ValueError("the file is empty or ends inside quotes")


def _decode_partition(
    formats: Mapping[str, str], top_rows: int | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode a partition's files into Arrow batches of blocks.

    Small blocks share a batch, because the per-batch overhead exceeds the cost of decoding a
    small file.
    """
    for batch in batches:
        blocks, row_count = [], 0
        for metadata, content in zip(
            batch.select(FILE_COLUMNS).to_pylist(), batch["file_bytes"]
        ):
            for block in iter_file_blocks(
                formats.get(metadata["folder"]), content.as_py(), top_rows
            ):
                blocks.append(metadata | block)
                row_count += 1 + len(block.get("rows", ()))
                if row_count >= ROWS_PER_BLOCK:
                    yield pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)
                    blocks, row_count = [], 0
        if blocks:
            yield pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)


def iter_file_blocks(
    kind: str | None, content: bytes | None, top_rows: int | None = None
) -> Iterator[dict]:
    """Stream a file's blocks. On a decode error, yield their tombstones and an error record."""
    if kind is None or content is None:
        yield {"problem": "missing" if kind else "unknown_folder"}
        return
    block_counts: Counter[int] = Counter()
    try:
        for sheet_no, (name, rows) in enumerate(_read_sheets(kind, content), 1):
            sheet = {
                "sheet_no": sheet_no,
                "sheet_name": name,
                "headings": next(rows, []),
            }
            for block in _chunk_rows(rows, top_rows):
                yield sheet | {
                    "rows_before": block_counts[sheet_no] * ROWS_PER_BLOCK,
                    "rows": block,
                }
                block_counts[sheet_no] += 1
    except _DECODE_ERRORS:
        for sheet_no, num_blocks in block_counts.items():
            for block_index in range(num_blocks):
                yield {
                    "sheet_no": sheet_no,
                    "rows_before": block_index * ROWS_PER_BLOCK,
                }
        yield {"problem": "unreadable"}


def _read_sheets(
    kind: str, content: bytes
) -> list[tuple[str | None, Iterator[RowCells]]]:
    if kind == "csv":
        return [(None, csv_records(content))]
    workbook = Workbook(io.BytesIO(content))
    return [(name, workbook.rows(path)) for name, path in workbook.tabs] or [
        (None, iter([]))
    ]


def _chunk_rows(
    rows: Iterator[RowCells], top_rows: int | None
) -> Iterator[list[RowCells]]:
    """Yield rows in block-sized chunks. All rows are consumed, even when ``top_rows`` is set."""
    yield list(islice(rows, ROWS_PER_BLOCK))[:top_rows]
    while block := list(islice(rows, ROWS_PER_BLOCK)):
        if top_rows is None:
            yield block
