"""Write Excel report workbooks in parallel, with a ledger sheet, a statement sheet or both.

Rows are shuffled and sorted as typed values and rendered to XML only afterwards, because the XML
is several times larger. Each file must be written by a single task, but that task only compresses
the incoming row stream and never holds all of it in memory.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, count, groupby, islice
from operator import itemgetter
from string import ascii_uppercase
from zipfile import ZipFile

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BooleanType, NumericType, StructField

from weekbook.functions import reusable
from weekbook.functions.labels import NOT_AVAILABLE, escape_formula, infer_value_kind
from weekbook.locations import Location
from weekbook.sinks.xlsx import ROW_NUMBER_PLACEHOLDER, STYLE_IDS, Tab, write_xlsx
from weekbook.sources.xlsx import MAX_ROWS

LEDGER_SHEET_NAME = "Master Log"
STATEMENT_SHEET_NAME = "Financial Summary"
STATEMENT_COLUMN_WIDTHS = {"Metric": 66, "Value": 18, "Note": 60}
LEDGER_COLUMN_WIDTH = 24

# Characters that are illegal in XML, and the (pattern, replacement) pairs that escape cell text.
_ILLEGAL_XML_CODEPOINTS = (*range(0x09), 0x0B, 0x0C, *range(0x0E, 0x20), 0xFFFE, 0xFFFF)
_ILLEGAL_XML_CHARS = "".join(rf"\u{code:04X}" for code in _ILLEGAL_XML_CODEPOINTS)
_XML_ESCAPES = (
    ("&", "&amp;"),
    ("<", "&lt;"),
    (">", "&gt;"),
    (r"\r", "&#13;"),
    (rf"_(?=x\p{{XDigit}}{{4}}[_{_ILLEGAL_XML_CHARS}])", "_x005F_"),
    *((rf"\u{code:04X}", f"_x{code:04X}_") for code in _ILLEGAL_XML_CODEPOINTS),
)

# Row types, in the order they are sorted within each workbook.
_NAME, _STATEMENT, _LEDGER = range(3)

_GROSS_PROFIT_PATTERN = re.compile(
    rb">Gross Profit</t></is></c><c [^>]*><v>([^<]*)</v>"
)

_FILES_PER_BATCH = 1_000

_MANIFEST_SCHEMA = pa.schema(
    {
        "workbook": pa.string(),
        "file_name": pa.string(),
        "ledger_rows": pa.int64(),
        "statement_lines": pa.int32(),
        "gross_profit": pa.float64(),
    }
)


def write_workbooks(
    workbooks: DataFrame,
    output_dir: str,
    ledger: DataFrame | None = None,
    statement: DataFrame | None = None,
    tab_rows: int = MAX_ROWS,
) -> DataFrame:
    """Write ``<output_dir>/<key>=<value>/.../<report_name>.xlsx`` for each row of ``workbooks``.

    The partition keys are all columns of ``workbooks`` except ``report_name``. The non-key columns
    of ``ledger`` form the ledger sheet, ordered by ``row_no`` if present; rows beyond ``tab_rows``
    overflow to additional sheets. A statement sheet is added if ``statement`` has matching lines.

    Writing is lazy: it happens when the returned manifest is evaluated. The manifest has one row
    per file, with stats read back from it. Files are published atomically, so task retries and
    reruns are idempotent.
    """
    key_schema = workbooks.drop("report_name").schema
    segments = (
        F.concat(F.lit(f"{key}="), F.col(key).cast("string"))
        for key in key_schema.names
    )
    partition_path = F.concat_ws("/", *segments).alias("workbook")

    def tag_rows(df: DataFrame, row_type: int, *columns: Column | str) -> DataFrame:
        return df.select(*key_schema.names, F.lit(row_type).alias("part"), *columns)

    tagged_dfs, ledger_fields = [tag_rows(workbooks, _NAME, "report_name")], []
    xml = F.when(F.col("part") == _NAME, F.col("report_name"))
    if statement is not None:
        style = F.create_map(*map(F.lit, chain(*STYLE_IDS.items())))[
            infer_value_kind(F.col("label"))
        ]
        text_cols = (
            escape_formula(F.col(name)).alias(name) for name in ("label", "warning")
        )
        line = F.struct(*text_cols, "value", style.alias("style")).alias("line")
        tagged_dfs.append(tag_rows(statement, _STATEMENT, line, "line_no"))
        label_cell = _text(F.col("line.label"))
        note_cell = _text(F.col("line.warning"))
        number_cell = _number_cell_xml(F.col("line.value"), F.col("line.style"))
        value_cell = F.coalesce(number_cell, _text(F.lit(NOT_AVAILABLE)))
        xml = xml.when(
            F.col("part") == _STATEMENT, _row_xml(label_cell, value_cell, note_cell)
        )
    if ledger is not None:
        ledger_fields = ledger.drop(*key_schema.names, "row_no").schema.fields
        sort_cols = [name for name in ledger.columns if name == "row_no"]
        entry = F.struct(*(field.name for field in ledger_fields)).alias("entry")
        tagged_dfs.append(tag_rows(ledger, _LEDGER, entry, *sort_cols))
        xml = xml.when(
            F.col("part") == _LEDGER, _row_xml(*map(_cell_xml, ledger_fields))
        )
    rows = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)
    root = Location(workbooks.sparkSession, output_dir).uri
    # Set the partition count explicitly so AQE does not coalesce the tasks: writing files costs
    # far more than the small shuffle size suggests.
    num_partitions = int(
        workbooks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    manifest = (
        rows.repartition(num_partitions, *key_schema.names)
        .sortWithinPartitions(*rows.drop("report_name", "line", "entry").columns)
        .select(partition_path, "part", xml.cast("binary").alias("xml"))
        .mapInArrow(
            partial(
                _write_partition,
                root,
                [field.name for field in ledger_fields],
                tab_rows,
            ),
            from_arrow_schema(_MANIFEST_SCHEMA),
        )
    )
    key_values = F.str_to_map("workbook", F.lit("/"), F.lit("="))
    return manifest.select(
        *(
            key_values[key.name].cast(key.dataType).alias(key.name)
            for key in key_schema
        ),
        *_MANIFEST_SCHEMA.names[1:],
    )


def assign_workbook_names(keys: DataFrame, report_name: str) -> DataFrame:
    """Deduplicate ``keys`` and add a ``report_name`` column, for :func:`write_workbooks`."""
    return keys.distinct().withColumn("report_name", F.lit(report_name))


def _row_xml(*cells: Column) -> Column:
    """Build a row's XML from cell fragments that lack the ``<c r="..."`` prefix. Skips nulls."""
    cell_elements = (
        F.concat(F.lit(f'<c r="{letter}{ROW_NUMBER_PLACEHOLDER}"'), cell)
        for letter, cell in zip(ascii_uppercase[: len(cells)], cells, strict=True)
    )
    return F.concat_ws(
        "",
        F.lit(f'<row r="{ROW_NUMBER_PLACEHOLDER}">'),
        *cell_elements,
        F.lit("</row>"),
    )


def _cell_xml(field: StructField) -> Column:
    value = F.col("entry")[field.name]
    if isinstance(field.dataType, BooleanType):
        return F.concat(F.lit(' t="b"'), _number_cell_xml(value.cast("int")))
    return (
        _number_cell_xml(value)
        if isinstance(field.dataType, NumericType)
        else _text(value)
    )


def _number_cell_xml(value: Column, style: Column | None = None) -> Column:
    style_attr = (
        [] if style is None else [F.lit(' s="'), style.cast("string"), F.lit('"')]
    )
    return F.concat(*style_attr, F.lit("><v>"), value.cast("string"), F.lit("</v></c>"))


@reusable
def _xml_escapes_literal() -> Column:
    return F.lit([list(escape) for escape in _XML_ESCAPES])


def _text(value: Column) -> Column:
    escaped = F.aggregate(
        _xml_escapes_literal(),
        value,
        lambda acc, escape: F.regexp_replace(acc, escape[0], escape[1]),
    )
    needs_escaping = value.rlike(f"[&<>\\r{_ILLEGAL_XML_CHARS}]") | value.contains("_x")
    return F.concat(
        F.lit(' t="inlineStr"><is><t xml:space="preserve">'),
        F.when(needs_escaping, escaped).otherwise(value),
        F.lit("</t></is></c>"),
    )


def _write_partition(
    root: str, headings: list[str], tab_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write the workbooks of one partition and yield their manifest rows in batches."""
    rows = chain.from_iterable(
        zip(
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            )
        )
        for batch in batches
    )
    manifest_rows = _write_each_workbook(root, headings, tab_rows, rows)
    while chunk := list(islice(manifest_rows, _FILES_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), _MANIFEST_SCHEMA)


def _write_each_workbook(
    root: str, headings: list[str], tab_rows: int, rows: Iterable[tuple]
) -> Iterator[tuple]:
    """Write workbooks sequentially, skipping those with no name row, which were not requested."""
    filesystem, base_dir = fs.FileSystem.from_uri(root.replace("s3a://", "s3://"))
    template = Tab(
        LEDGER_SHEET_NAME,
        [LEDGER_COLUMN_WIDTH] * len(headings),
        [_header_row_xml(headings)],
    )
    statement_header = _header_row_xml(STATEMENT_COLUMN_WIDTHS)
    temp_name = f".{uuid.uuid4().hex}.draft"
    for partition_path, workbook_rows in groupby(rows, itemgetter(0)):
        buffered = {_NAME: [], _STATEMENT: [], _LEDGER: []}
        while not buffered[_LEDGER] and (row := next(workbook_rows, None)):
            buffered[row[1]].append(row[2])
        if not buffered[_NAME]:
            continue
        ledger_rows = chain(buffered[_LEDGER], map(itemgetter(2), workbook_rows))
        sheets = (
            _split_ledger_sheets(template, ledger_rows, tab_rows) if headings else []
        )
        if buffered[_STATEMENT]:
            lines = [statement_header, *buffered[_STATEMENT]]
            sheets = chain(
                sheets,
                [
                    Tab(
                        STATEMENT_SHEET_NAME,
                        list(STATEMENT_COLUMN_WIDTHS.values()),
                        lines,
                    )
                ],
            )
        file_name = f"{buffered[_NAME][0].decode()}.xlsx"
        stats = _publish_workbook(
            filesystem, f"{base_dir}/{partition_path}", temp_name, file_name, sheets
        )
        yield partition_path, file_name, *stats


def _split_ledger_sheets(
    template: Tab, rows: Iterator[bytes], tab_rows: int
) -> Iterator[Tab]:
    for sheet_no in count(1):
        first_row = list(islice(rows, 1))
        if sheet_no > 1 and not first_row:
            return
        name = template.name if sheet_no == 1 else f"{template.name} {sheet_no}"
        yield Tab(
            name,
            template.widths,
            chain(template.rows, first_row, islice(rows, tab_rows - 2)),
        )


def _header_row_xml(headings: Iterable[str]) -> bytes:
    cells = "".join(
        f'<c r="{letter}1" t="inlineStr"><is><t>{header}</t></is></c>'
        for letter, header in zip(ascii_uppercase, headings)
    )
    return f'<row r="1">{cells}</row>'.encode()


def _publish_workbook(
    filesystem: fs.FileSystem,
    output_dir: str,
    temp_name: str,
    file_name: str,
    sheets: Iterable[Tab],
) -> tuple:
    """Write to a temporary file, read it back, move it to its final path and return its stats."""
    temp_path = f"{output_dir}/{temp_name}"
    filesystem.create_dir(output_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**16
    ) as file:
        sheet_paths = write_xlsx(file, sheets)
    with filesystem.open_input_file(temp_path) as file:
        stats = _read_workbook_stats(ZipFile(file), sheet_paths)
    filesystem.move(temp_path, f"{output_dir}/{file_name}")
    return stats


def _read_workbook_stats(
    zip_file: ZipFile, sheet_paths: dict[str, str]
) -> tuple[int, int, float | None]:
    """Count rows and extract the gross profit from the raw XML, without parsing every cell."""
    ledger_rows = 0
    statement_lines = 0
    profit_match = None
    for name, path in sheet_paths.items():
        if name == STATEMENT_SHEET_NAME:
            xml = zip_file.read(path)
            statement_lines = xml.count(b"</row>") - 1
            profit_match = _GROSS_PROFIT_PATTERN.search(xml)
            continue
        with zip_file.open(path) as stream:
            tail = b""
            while chunk := stream.read(2**20):
                ledger_rows += (tail + chunk).count(b"</row>")
                tail = chunk[-5:]
        ledger_rows -= 1
    return (
        ledger_rows,
        statement_lines,
        float(profit_match[1]) if profit_match else None,
    )
