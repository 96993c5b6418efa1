"""Tests for the file ingestion jobs, run against the generated inbox.

A simple reference parser that shares no code with the library loads the files into tables. The
reference SQL queries then compute the expected results from those tables.
"""

import io
import re
from html import unescape
from zipfile import BadZipFile, ZipFile

import pandas as pd
import pytest

from tests.builders import read_rows, write_tables
from tests.comparison import assert_same_rows, run_reference_query
from weekbook.functions.cells import NULL_MARKERS
from weekbook.jobs import JOBS
from weekbook.plans.publishing import PublishedReports
from weekbook.sources.inbox import BILL_HEADERS, ORDER_HEADERS

OPTIONAL_HEADERS = {
    "Notes",
    "Order Date",
    "LTL Freight",
    "Label Fee",
    "Receiving",
    "Returns",
    "Storage",
}


def reference_parse_workbook(content: bytes) -> dict[str, list[list]]:
    """Return the rows of each sheet. Only supports simple workbooks like the generated ones."""
    archive = ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(xml: str) -> str:
        return unescape("".join(re.findall(r"<[tv](?: [^>]*)?>([^<]*)", xml)))

    shared_strings = [
        extract_text(item)
        for item in parts.get("xl/sharedStrings.xml", "").split("<si>")[1:]
    ]
    targets = dict(
        re.findall(r'Id="(\w+)".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"])
    )
    sheets = {}
    for name, rel_id in re.findall(
        r'<sheet name="(.*?)".*?r:id="(\w+)"', parts["xl/workbook.xml"]
    ):
        rows = sheets[unescape(name)] = []
        cells = re.findall(
            r'(?s)<c r="([A-Z])(\d+)"(.*?)>(.*?)</c>', parts[f"xl/{targets[rel_id]}"]
        )
        for column_letter, row_no, attributes, body in cells:
            value = None if 't="e"' in attributes else extract_text(body)
            if 't="s"' in attributes:
                value = shared_strings[int(value)]
            elif ' s="' in attributes:
                timestamp = pd.to_datetime(float(value), unit="D", origin="1899-12-30")
                value = f"{timestamp.round('min'):%Y-%m-%d %H:%M}"
            rows += [[] for _ in range(int(row_no) - len(rows))]
            rows[-1] += [None] * (ord(column_letter) - ord("A") - len(rows[-1])) + [
                value
            ]
    return sheets


def reference_parse_file(file: dict) -> list[dict] | None:
    """Parse an order export or bill into rows keyed by table column, or return None if invalid."""
    try:
        if file["folder"] == "orders":
            raw_pdf = pd.read_csv(
                io.BytesIO(file["file_bytes"]), header=None, dtype=str
            )
            headers, *rows = raw_pdf.fillna("").to_numpy().tolist()
            header_map = ORDER_HEADERS
        else:
            headers, *rows = next(
                iter(reference_parse_workbook(file["file_bytes"]).values())
            )
            description_headers = [
                header for header in headers if "description" in header.lower()
            ]
            header_map = BILL_HEADERS | dict(zip(["description"], description_headers))
    except (ValueError, BadZipFile):
        return None
    if set(header_map.values()) - OPTIONAL_HEADERS - set(headers):
        return None
    period = {"store_id": file["store_id"], "period_no": file["period_no"]}
    records = (dict(zip(headers, row)) for row in rows if row)
    return [
        period | {name: record.get(header_map[name]) for name in header_map}
        for record in records
    ]


@pytest.fixture(scope="module")
def files(medium_dir) -> list[dict]:
    return sorted(
        read_rows(medium_dir, "inbox_files"), key=lambda file: file["file_id"]
    )


@pytest.fixture(scope="module")
def deliveries(files) -> list[tuple[tuple, int, list | None]]:
    """Return ((store_id, period_no, folder), file_id, rows) for each order export and bill."""
    return [
        (
            (file["store_id"], file["period_no"], file["folder"]),
            file["file_id"],
            reference_parse_file(file),
        )
        for file in files
        if file["folder"] in ("orders", "billing")
    ]


def test_export_and_bill_validation_matches_reference(spark, medium_dir, deliveries):
    statuses = (
        JOBS["validate_inbox"](spark, medium_dir).where("folder <> 'reports'").collect()
    )
    expected_validity = {file_id: rows is not None for _, file_id, rows in deliveries}
    assert {row.file_id: row.status == "ok" for row in statuses} == expected_validity
    assert set(expected_validity.values()) == {True, False}


def test_scanned_charges_match_reference(spark, medium_dir, deliveries, tmp_path):
    rows = [
        row for key, _, rows in deliveries if key[2] == "billing" for row in rows or []
    ]
    expected = run_reference_query(
        "typed_charges", write_tables(tmp_path, warehouse_charges=rows)
    )
    scanned_df = JOBS["scan_billing_workbooks"](spark, medium_dir).drop(
        "file_id", "row_no"
    )
    assert_same_rows(scanned_df, expected.select(scanned_df.columns))


def test_stream_loader_keeps_latest_valid_file(spark, medium_dir, deliveries):
    loaded = JOBS["stream_inbox_loader"](spark, medium_dir).dropna().collect()
    assert {row[:3]: (row.loaded_file_id, row.stored_rows) for row in loaded} == {
        key: (file_id, len(rows))
        for key, file_id, rows in deliveries
        if rows is not None
    }


def test_period_report_tables_match_reference(
    spark, medium_dir, deliveries, tmp_path, output
):
    reported = (
        JOBS["period_report"](spark, medium_dir, output)
        .where("status = 'ok'")
        .collect()
    )
    latest_rows = {key: rows for key, _, rows in deliveries}
    periods = [
        (store, week)
        for store, week, *_, is_complete in (
            row.values()
            for row in run_reference_query(
                "merge_period_inputs", medium_dir
            ).to_pylist()
        )
        if is_complete
        and None
        not in (latest_rows.get((store, week, f)) for f in ("orders", "billing"))
    ]
    assert sorted(row[:2] for row in reported) == sorted(periods)

    data_dir = write_tables(
        tmp_path,
        order_lines=[
            row for period in periods for row in latest_rows[*period, "orders"]
        ],
        warehouse_charges=[
            row for period in periods for row in latest_rows[*period, "billing"]
        ],
        period_inputs=read_rows(medium_dir, "period_inputs"),
    )
    published = PublishedReports(spark, f"{output}/reports")
    statement = run_reference_query("period_statement", data_dir)
    ledger = run_reference_query("master_ledger", data_dir).drop_columns(
        ["line_id", "charge_id"]
    )
    assert_same_rows(
        published.statement.read().select(statement.column_names), statement
    )
    assert_same_rows(published.ledger.read().select(ledger.column_names), ledger)


def test_report_workbook_cells_and_totals_match_reference(
    spark, medium_dir, files, tmp_path
):
    reports, sheets, rows, cells = [], [], [], []
    for file in (file for file in files if file["folder"] == "reports"):
        try:
            rows_by_sheet = reference_parse_workbook(file["file_bytes"])
        except BadZipFile:
            continue
        report_key = {"report_id": file["file_id"]}
        reports.append(file | report_key)
        for sheet_no, (name, sheet_rows) in enumerate(rows_by_sheet.items(), 1):
            sheets.append(report_key | {"sheet_name": name, "headings": sheet_rows[0]})
            rows += [{"sheet_id": len(sheets), "cells": row} for row in sheet_rows[1:]]
            cells += [
                (
                    file["file_id"],
                    sheet_no,
                    row_no,
                    column_no,
                    file["store_id"],
                    name,
                    cell,
                )
                for row_no, row in enumerate(sheet_rows, 1)
                for column_no, cell in enumerate(row, 1)
                if cell not in (None, *NULL_MARKERS)
            ]
    data_dir = write_tables(
        tmp_path, report_files=reports, report_sheets=sheets, report_rows=rows
    )
    selected_sheets = run_reference_query("select_report_sheets", data_dir).to_pylist()
    valid_report_ids = {
        row["report_id"] for row in selected_sheets if row["status"] == "ok"
    }

    scanned_cells = JOBS["scan_report_workbooks"](spark, medium_dir).collect()
    assert sorted(scanned_cells) == [
        cell for cell in cells if cell[0] in valid_report_ids
    ]
    combined_df = JOBS["combined_report_from_workbooks"](spark, medium_dir)
    assert_same_rows(combined_df, run_reference_query("combined_report", data_dir))
