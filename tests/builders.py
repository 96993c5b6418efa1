"""Builders for input tables, exports and workbooks. All test names and addresses are fictitious."""

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from string import ascii_uppercase
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.parquet as pq

from weekbook.sources import layouts
from weekbook.sources.inbox import BILL_HEADERS, ORDER_HEADERS

LAYOUTS = {layout.name: layout for layout in layouts.TABLE_SCHEMAS}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
}
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables, empty by default. Rows default to store 1, week 1 and increasing ids."""
    for name in LAYOUTS:
        append_rows(folder, name, tables.get(name, []))
    return str(folder)


def append_rows(folder: Path | str, table: str, rows: Iterable[Mapping]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_schema = LAYOUTS[table]
    column_types = {**table_schema.fixed, **dict.fromkeys(table_schema.cells, "string")}
    path = Path(table_schema.path(folder))
    path.mkdir(parents=True, exist_ok=True)
    part_number = len(list(path.iterdir()))
    records = [
        {
            next(iter(column_types)): 10_000 * part_number + row_number,
            "store_id": 1,
            "period_no": 1,
            **row,
        }
        for row_number, row in enumerate(rows, 1)
    ]
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )
    pq.write_table(
        pa.Table.from_pylist(records, schema), path / f"part-{part_number}.parquet"
    )


def read_rows(folder: Path | str, table: str) -> list[dict]:
    """Read a table's raw rows."""
    return pq.read_table(LAYOUTS[table].path(folder)).to_pylist()


def line(name, quantity, price, total=None, shipping=0, taxes=0, **overrides) -> dict:
    """Build an order line. Passing ``total`` makes it the order's header line."""
    cells = {"lineitem_quantity": quantity, "lineitem_price": price}
    if total is not None:
        cells |= {
            "total": total,
            "shipping": shipping,
            "taxes": taxes,
            "order_source": "web",
        }
    return {
        "order_name": name,
        **{key: str(value) for key, value in cells.items()},
        **overrides,
    }


def shipment(order_name, cost, **overrides) -> dict:
    """Build a shipment charge whose entire cost is shipping. Without an order it is a sample."""
    cells = {"store_order_number": order_name, "total_shipping_cost": str(cost)}
    return {"charge_type": "Shipment Order", **cells, **overrides}


def entry(starting_inventory, fee, **overrides) -> dict:
    """Build a row of owner-entered inputs for a period."""
    inputs = {
        "starting_inventory": str(starting_inventory),
        "payment_processing_fee": str(fee),
    }
    return inputs | overrides


def build_archive_tables(
    reports: Sequence[tuple[str, Mapping[str, Sequence]]], store_id=1
) -> dict:
    """Build the three archive tables from ``(file name, {sheet name: rows})``, header row first."""
    tables = {"report_files": [], "report_sheets": [], "report_rows": []}
    for report_id, (file_name, sheets) in enumerate(reports, 1):
        tables["report_files"].append({"file_name": file_name, "store_id": store_id})
        for name, (headers, *rows) in sheets.items():
            sheet = {"report_id": report_id, "sheet_name": name, "headings": headers}
            tables["report_sheets"].append(sheet)
            sheet_id = len(tables["report_sheets"])
            tables["report_rows"] += [
                {"sheet_id": sheet_id, "cells": cells} for cells in rows
            ]
    return tables


def build_export_file(lines: Iterable[Mapping], **overrides) -> dict:
    """Build an inbox row containing ``lines`` as a CSV order export."""
    buffer = io.StringIO()
    records = ([row.get(name) for name in ORDER_HEADERS] for row in lines)
    csv.writer(buffer).writerows([ORDER_HEADERS.values(), *records])
    content = buffer.getvalue().encode()
    return {
        "folder": "orders",
        "file_name": "orders.csv",
        "file_bytes": content,
        **overrides,
    }


def build_bill_file(charges: Iterable[Mapping], **overrides) -> dict:
    """Build an inbox row containing ``charges`` as an .xlsx warehouse bill."""
    headers = BILL_HEADERS | {"description": "Item Description"}
    rows = ([row.get(name) for name in headers] for row in charges)
    content = workbook({"Charges": [list(headers.values()), *rows]})
    return {
        "folder": "billing",
        "file_name": "bill.xlsx",
        "file_bytes": content,
        **overrides,
    }


def workbook(
    sheets: Mapping[str, Sequence | str], shared_strings="", styles="", settings=""
) -> bytes:
    """Build an .xlsx file. Each sheet is given as rows of strings or as raw row XML."""
    targets = {"sharedStrings": "strings.xml", "styles": "/xl/styles.xml"}
    relationships = [
        _relationship_xml(rel_type, rel_type, target)
        for rel_type, target in targets.items()
    ]
    parts, sheets_xml = {}, ""
    for index, (name, rows) in enumerate(sheets.items()):
        part = f"tabs/{len(sheets) - index}.xml"
        relationships.append(_relationship_xml(f"tab{index}", "worksheet", part))
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{9 - index}" r:id="tab{index}"/>'
        )
        xml = rows if isinstance(rows, str) else _rows_xml(rows)
        parts[f"xl/{part}"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{xml}</sheetData></worksheet>'
        )
    parts |= {
        "_rels/.rels": f"<Relationships>{_relationship_xml('a', 'officeDocument', 'xl/a.xml')}</Relationships>",
        "xl/_rels/a.xml.rels": f"<Relationships>{''.join(relationships)}</Relationships>",
        "xl/a.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        f"{settings}<sheets>{sheets_xml}</sheets></workbook>",
        "xl/strings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{_SPREADSHEET_NS}">{styles}</styleSheet>',
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def _relationship_xml(rel_id: str, rel_type: str, target: str) -> str:
    return f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'


def _rows_xml(rows: Sequence[Sequence]) -> str:
    xml = ""
    for row_number, cells in enumerate(rows, 1):
        cells_xml = "".join(
            f'<c r="{column_letter}{row_number}" t="inlineStr"><is><t>{escape(cell)}</t></is></c>'
            for column_letter, cell in zip(ascii_uppercase, cells or [])
            if cell is not None
        )
        xml += f'<row r="{row_number}">{cells_xml}</row>' if cells_xml else ""
    return xml
