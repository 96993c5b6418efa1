"""Stream pre-rendered XML rows into an .xlsx file. Runs inside a task, in constant memory."""

from collections.abc import Iterable
from functools import lru_cache
from itertools import chain, islice
from typing import BinaryIO, NamedTuple
from zipfile import ZIP_DEFLATED, ZIP_STORED, ZipFile

# Replaced with the row number at write time. It cannot collide with cell text, in which control
# characters are escaped.
ROW_NUMBER_PLACEHOLDER = "\x01"

# Cell style index for each value kind, matching the style sheet below.
STYLE_IDS = {"money": 1, "percent": 2, "count": 3}

_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_SPREADSHEET_NS = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats"
_STYLE_SHEET = (
    f'<styleSheet xmlns="{_SPREADSHEET_NS}">'
    '<numFmts><numFmt numFmtId="164" formatCode="&quot;$&quot;#,##0.00"/></numFmts>'
    '<fonts><font><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills><fill><patternFill patternType="none"/></fill></fills>'
    "<borders><border/></borders>"
    '<cellStyleXfs><xf numFmtId="0"/></cellStyleXfs>'
    '<cellXfs><xf numFmtId="0"/>'
    '<xf numFmtId="164" applyNumberFormat="1"/>'
    '<xf numFmtId="10" applyNumberFormat="1"/>'
    '<xf numFmtId="3" applyNumberFormat="1"/></cellXfs>'
    "</styleSheet>"
)
_ROWS_PER_WRITE = 1_000


class Tab(NamedTuple):
    """A worksheet's name, column widths and XML rows, starting with the header row."""

    name: str
    widths: list[int]
    rows: Iterable[bytes]


def write_xlsx(file: BinaryIO, sheets: Iterable[Tab]) -> dict[str, str]:
    """Write the sheets in order as a workbook and return each one's zip path, keyed by name."""
    sheet_paths = {}
    with ZipFile(file, "w", ZIP_DEFLATED, compresslevel=1) as zip_file:
        for sheet_no, sheet in enumerate(sheets, 1):
            sheet_paths[sheet.name] = f"xl/worksheets/sheet{sheet_no}.xml"
            with zip_file.open(
                sheet_paths[sheet.name], "w", force_zip64=True
            ) as stream:
                _write_sheet(stream, sheet)
        for path, content in _static_parts(tuple(sheet_paths)).items():
            zip_file.writestr(path, content, ZIP_STORED)
    return sheet_paths


@lru_cache
def _static_parts(names: tuple[str, ...]) -> dict[str, str]:
    """Build the package parts that depend only on sheet names. They are too small to compress."""
    targets = [
        ("worksheet", f"worksheets/sheet{n}.xml") for n in range(1, len(names) + 1)
    ]
    targets.append(("styles", "styles.xml"))
    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{n}" r:id="rId{n}"/>'
        for n, name in enumerate(names, 1)
    )
    return {
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/styles.xml": _STYLE_SHEET,
        "xl/_rels/workbook.xml.rels": _links(targets),
        "_rels/.rels": _links([("officeDocument", "xl/workbook.xml")]),
        "[Content_Types].xml": _content_types_xml(
            [("sheet.main", "workbook.xml"), *targets]
        ),
    }


def _write_sheet(stream: BinaryIO, sheet: Tab) -> None:
    placeholder = ROW_NUMBER_PLACEHOLDER.encode()
    numbered_rows = (
        row.replace(placeholder, b"%d" % n) for n, row in enumerate(sheet.rows, 1)
    )
    fragments = chain(
        [_sheet_xml_prefix(tuple(sheet.widths))],
        numbered_rows,
        [b"</sheetData></worksheet>"],
    )
    while chunk := b"".join(islice(fragments, _ROWS_PER_WRITE)):
        stream.write(chunk)


@lru_cache
def _sheet_xml_prefix(widths: tuple[int, ...]) -> bytes:
    columns = "".join(
        f'<col min="{n}" max="{n}" width="{width}" customWidth="1"/>'
        for n, width in enumerate(widths, 1)
    )
    return f'<worksheet xmlns="{_SPREADSHEET_NS}"><cols>{columns}</cols><sheetData>'.encode()


def _links(targets: list[tuple[str, str]]) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{n}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{path}"/>'
        for n, (rel_type, path) in enumerate(targets, 1)
    )
    return f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">{relationships}</Relationships>'


def _content_types_xml(parts: list[tuple[str, str]]) -> str:
    overrides = "".join(
        f'<Override PartName="/xl/{path}" '
        f'ContentType="{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.{part_type}+xml"/>'
        for part_type, path in parts
    )
    return (
        f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">'
        f'<Default Extension="rels" ContentType="{_MEDIA_TYPE_PREFIX}-package.relationships+xml"/>'
        f'<Default Extension="xml" ContentType="application/xml"/>{overrides}</Types>'
    )
