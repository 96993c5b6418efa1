"""Read cell text from an .xlsx workbook. Runs in a Spark task; values are parsed later in Spark."""

import posixpath
import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from typing import BinaryIO
from xml.etree import ElementTree
from zipfile import ZIP_DEFLATED, ZIP_STORED, ZipFile

# Worksheet size limits of the XLSX format.
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

# IDs of the built-in XLSX date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER_PATTERN = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")

RowCells = list[str | None]


class Workbook:
    """An open workbook. ``tabs`` lists each worksheet's name and part path, in workbook order."""

    def __init__(self, file: BinaryIO):
        self.parts = ZipFile(file)
        if {info.compress_type for info in self.parts.infolist()} - {
            ZIP_STORED,
            ZIP_DEFLATED,
        }:
            raise ValueError("the format allows no other compression than deflate")
        workbook_path = next(
            path
            for _, rel_type, path in self._links("")
            if rel_type == "officeDocument"
        )
        relationships = self._links(workbook_path)
        paths_by_id = {rel_id: path for rel_id, _, path in relationships}
        paths_by_type = {rel_type: path for _, rel_type, path in relationships}
        root = self._parse(workbook_path)
        self._namespace = root.tag.removesuffix("workbook")
        self.tabs = [
            (
                sheet.get("name"),
                paths_by_id[next(v for k, v in sheet.items() if k.endswith("}id"))],
            )
            for sheet in root.iterfind("{*}sheets/{*}sheet")
        ]
        self._from_1904 = any(
            settings.get("date1904") in ("1", "true")
            for settings in root.iterfind("{*}workbookPr")
        )
        strings_path = paths_by_type.get("sharedStrings")
        styles_path = paths_by_type.get("styles")
        self._strings = (
            [self._string(item) for item in self._parse(strings_path)]
            if strings_path
            else []
        )
        self._date_styles = (
            _date_styles(self._parse(styles_path)) if styles_path else set()
        )

    def rows(self, part_path: str) -> Iterator[RowCells]:
        """Yield a worksheet's rows from row 1 to the last stored row, each up to its last stored cell."""
        row_tag, prev_row_number = f"{self._namespace}row", 0
        with self.parts.open(part_path) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag != row_tag:
                    continue
                row_number = int(element.get("r", prev_row_number + 1))
                if not 0 < row_number - prev_row_number <= MAX_ROWS:
                    raise ValueError(f"row {row_number} follows row {prev_row_number}")
                yield from ([] for _ in range(prev_row_number + 1, row_number))
                yield self._cells(element)
                element.clear()
                prev_row_number = row_number

    def _cells(self, row: ElementTree.Element) -> RowCells:
        cells: RowCells = []
        column_index = -1
        for cell in row.findall(f"{self._namespace}c"):
            address = cell.get("r")
            column_index = _column_index(address) if address else column_index + 1
            cells.extend([None] * (column_index + 1 - len(cells)))
            cells[column_index] = self._text(cell)
        return cells

    def _text(self, cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._string, cell.findall(f"{self._namespace}is")))
        raw_value = cell.findtext(f"{self._namespace}v")
        if not raw_value or cell_type == "e":
            return None
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "d":
            return _format_to_minute(
                datetime.fromisoformat(raw_value) + timedelta(seconds=30)
            )
        if cell_type == "n" and cell.get("s", "0") in self._date_styles:
            return self._date(raw_value)
        return raw_value

    def _string(self, item: ElementTree.Element) -> str:
        """Return the text of a plain or rich-text string, excluding phonetic hints."""
        runs = item.findall(f"{self._namespace}r") or [item]
        text = "".join(run.findtext(f"{self._namespace}t", "") for run in runs)
        return _ESCAPED_CHARACTER_PATTERN.sub(
            lambda match: chr(int(match[1], 16)), text
        )

    def _date(self, serial: str) -> str:
        try:
            days = Decimal(serial)
            # The 1900 date system incorrectly treats 1900 as a leap year.
            epoch = (
                datetime(1904, 1, 1)
                if self._from_1904
                else datetime(1899, 12, 30 + (days < 60))
            )
            minutes = float((days * 24 * 60).to_integral_value(ROUND_HALF_UP))
            return _format_to_minute(epoch + timedelta(minutes=minutes))
        except ArithmeticError:
            return serial

    def _links(self, part_path: str) -> list[tuple[str, str, str]]:
        """Return the ID, type and target path of each relationship of ``part_path``."""
        directory, filename = posixpath.split(part_path)
        return [
            (
                rel.get("Id"),
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(
                    posixpath.join(directory, rel.attrib["Target"])
                ).lstrip("/"),
            )
            for rel in self._parse(
                posixpath.join(directory, "_rels", f"{filename}.rels")
            )
        ]

    def _parse(self, part_path: str) -> ElementTree.Element:
        return ElementTree.fromstring(self.parts.read(part_path))


def _date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the indexes of the cell styles that format a number as a date or time."""
    is_date_format = {str(format_id): True for format_id in _DATE_FORMAT_IDS}
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        is_date_format[custom_format.get("numFmtId")] = bool(
            re.search("[dmyhs]", format_code, re.IGNORECASE)
        )
    format_ids = (
        style.get("numFmtId") for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


def _column_index(address: str) -> int:
    """Return the zero-based column index of a cell address: 0 for ``A7``, 27 for ``AB7``."""
    column_number = 0
    for letter in address.rstrip("0123456789"):
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    if not 0 < column_number <= MAX_COLUMNS:
        raise ValueError(f"no such cell: {address}")
    return column_number - 1


def _format_to_minute(timestamp: datetime) -> str:
    return timestamp.replace(tzinfo=None).isoformat(" ", "minutes")
