"""Tests for inbox file ingestion. The corrupt files are synthetic, built for these tests."""

import csv
import io
from itertools import count, islice
from pathlib import Path
from random import Random

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import (
    build_bill_file,
    build_export_file,
    line,
    read_rows,
    shipment,
    workbook,
    write_tables,
)
from weekbook.plans import intake
from weekbook.plans.ledgers import orders_ledger_from_files
from weekbook.sinks.tables import StoredTable
from weekbook.sources import decoding
from weekbook.sources.decoding import ROWS_PER_BLOCK, csv_records
from weekbook.sources.inbox import BILL_HEADERS, ORDER_HEADERS
from weekbook.sources.xlsx import Workbook

HEADER = ",".join(ORDER_HEADERS.values())


def build_inbox_row(folder: str, content: bytes | None) -> dict:
    return {"folder": folder, "file_name": "any", "file_bytes": content}


def read_first_sheet(content: bytes) -> list:
    book = Workbook(io.BytesIO(content))
    return list(book.rows(book.tabs[0][1]))


def test_invalid_files_are_quarantined_with_reason(spark, tmp_path, output):
    bill_rows = [list(BILL_HEADERS.values())]
    cases = [
        ("unknown_folder", "Orders", None),
        ("missing", "orders", None),
        ("unreadable", "orders", b""),
        ("unreadable", "orders", b"\xef\xbb\xbf\r\n"),
        ("unreadable", "orders", HEADER.encode("utf-16")),
        ("unreadable", "orders", f'{HEADER}\n#1,"open quote\n'.encode()),
        (
            "unreadable",
            "orders",
            b"Name\n" + b"#1\n" * 2 * ROWS_PER_BLOCK + b"#1,too long",
        ),
        ("unreadable", "billing", b"<html>Session expired</html>"),
        ("unreadable", "billing", workbook({"Charges": bill_rows})[:-30]),
        ("unreadable", "billing", workbook({"Charges": bill_rows, "Rates": "<row>"})),
        (
            "unreadable",
            "reports",
            workbook({"Master Log": '<row><c t="s"><v>4</v></c></row>'}),
        ),
        ("missing_column", "orders", HEADER.replace("Total", "total").encode()),
        (
            "missing_column",
            "billing",
            workbook({"Rates": [["a"]], "Charges": bill_rows}),
        ),
        ("missing_column", "billing", workbook({"Charges": [[], *bill_rows]})),
        ("no_sheet", "reports", workbook({})),
        (
            "no_sheet",
            "reports",
            workbook({"P&L": [["a"], *[[]] * 50, ["Gross Revenue"]]}),
        ),
        ("ok", "reports", workbook({"P&L": [["a"], *[[]] * 49, ["Gross Revenue"]]})),
        ("ok", "reports", workbook({"Notes": [], "P&L": [[None, "METRICS"]]})),
        ("ok", "orders", HEADER.removesuffix(",Notes").encode("utf-8-sig")),
        ("ok", "billing", workbook({"Charges": bill_rows, "Rates": [["a"]]})),
    ]
    data_dir = write_tables(
        tmp_path, inbox_files=[build_inbox_row(*case[1:]) for case in cases]
    )
    statuses = (
        intake.validate_inbox(spark, data_dir, output).orderBy("file_id").collect()
    )
    assert [row.status for row in statuses] == [case[0] for case in cases]
    quarantined = (
        StoredTable(spark, f"{output}/quarantine").read().orderBy("file_id").collect()
    )
    assert [row.reason for row in quarantined] == [
        case[0] for case in cases if case[0] != "ok"
    ]


def test_random_corruption_does_not_fail_the_job(spark, small_dir, tmp_path):
    rng = Random(3)
    files = [file for file in read_rows(small_dir, "inbox_files") if file["file_bytes"]]
    corrupt_files = []
    for file in rng.choices(files, k=600):
        content = bytearray(file["file_bytes"])
        content[-rng.randint(1, len(content))] = rng.randrange(256)
        corrupt_files.append(build_inbox_row(file["folder"], bytes(content)))
    statuses = intake.validate_inbox(
        spark, write_tables(tmp_path, inbox_files=corrupt_files)
    ).collect()
    assert len(statuses) == len(corrupt_files)
    assert {"ok", "unreadable"} <= {row.status for row in statuses}


def test_export_columns_are_resolved_by_header(spark, tmp_path):
    reordered_csv = (
        f'Total,Notes,x,{HEADER}\r\n\r\n 9.5 ," a,""b""\r\nc\\",,#1\r\nN/A\r\n'
    )
    files = [
        build_inbox_row("orders", reordered_csv.encode("utf-8-sig")),
        build_inbox_row("orders", f'{HEADER}\n#2\n"'.encode()),
        build_inbox_row("orders", b"Name\n#3"),
    ]
    lines_df = intake.scan_order_exports(
        spark, write_tables(tmp_path, inbox_files=files)
    )
    columns = ("file_id", "record_no", "order_name", "total", "notes")
    assert sorted(lines_df.select(*columns).collect()) == [
        (1, 1, "#1", 9.5, ' a,"b"\r\nc\\'),
        (1, 2, None, None, None),
    ]


@pytest.mark.parametrize("size", [ROWS_PER_BLOCK, 2 * ROWS_PER_BLOCK + 1])
def test_row_numbers_are_preserved_across_blocks(spark, tmp_path, size):
    files = [
        build_export_file(line("#1", record_no, 5) for record_no in range(1, size + 1)),
        build_bill_file(shipment("#1", row_no) for row_no in range(2, size + 2)),
    ]
    data_dir = write_tables(tmp_path, inbox_files=files)
    lines_df = intake.scan_order_exports(spark, data_dir)
    charges_df = intake.scan_billing_workbooks(spark, data_dir)
    assert (
        lines_df.count()
        == lines_df.where("record_no = lineitem_quantity").count()
        == size
    )
    assert (
        charges_df.count()
        == charges_df.where("row_no = total_shipping_cost").count()
        == size
    )


def test_large_file_spans_partitions_and_corrupt_tail_rejects_whole_file(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    valid_file = build_export_file(
        line("#1", quantity, 5) for quantity in range(12 * ROWS_PER_BLOCK)
    )
    truncated_file = valid_file | {
        "file_bytes": valid_file["file_bytes"] + b'"open quote'
    }
    lines_df = intake.scan_order_exports(
        spark, write_tables(tmp_path, inbox_files=[valid_file, truncated_file])
    )
    partition_counts = (
        lines_df.groupBy("file_id", F.spark_partition_id()).count().collect()
    )
    assert len(partition_counts) > 3 and {row.file_id for row in partition_counts} == {
        1
    }
    assert sum(row["count"] for row in partition_counts) == 12 * ROWS_PER_BLOCK


def test_blocks_are_yielded_lazily(monkeypatch):
    infinite_records = (["cell"] for _ in count())
    monkeypatch.setattr(decoding, "csv_records", lambda _: infinite_records)
    blocks = islice(decoding.iter_file_blocks("csv", b""), 3)
    assert [block["rows_before"] for block in blocks] == [
        0,
        ROWS_PER_BLOCK,
        2 * ROWS_PER_BLOCK,
    ]


@pytest.mark.parametrize("xlsx", [False, True])
def test_orders_ledger_tolerates_missing_export_columns(spark, tmp_path, output, xlsx):
    files = [
        build_inbox_row(
            "orders", b"Total,Lineitem price,Lineitem quantity\n69,30,2\n69,30,2"
        ),
        build_inbox_row("orders", b"Name,Lineitem quantity\n#7,3"),
        build_inbox_row("orders", b"Name\n#8,too long"),
        build_inbox_row("orders", None),
    ]
    data_dir = write_tables(tmp_path, inbox_files=files)
    ledger_df = orders_ledger_from_files(spark, data_dir, output, xlsx)
    columns = (
        "file_id",
        "record_no",
        "order_id",
        "box_or_bar_or_case",
        "total_bars_sold",
        "total",
    )
    assert sorted(ledger_df.select(*columns).collect()) == [
        (1, 1, None, "box", 14, 69),
        (1, 2, None, "box", 14, 69),
        (2, 1, "#7", None, 0, None),
    ]
    skipped_df = StoredTable(spark, f"{output}/exports_skipped").read()
    assert dict(skipped_df.select("file_id", "reason").collect()) == {
        3: "unreadable",
        4: "missing",
    }
    assert len(list(Path(output).rglob("*.xlsx"))) == 2 * xlsx


def test_export_parsing_matches_pandas(spark, medium_dir):
    scanned_pdf = intake.scan_order_exports(spark, medium_dir).toPandas()
    contents = {
        row["file_id"]: row["file_bytes"]
        for row in read_rows(medium_dir, "inbox_files")
    }
    assert scanned_pdf.file_id.nunique() > 10
    for file_id, lines_pdf in scanned_pdf.sort_values("record_no").groupby("file_id"):
        expected_pdf = pd.read_csv(io.BytesIO(contents[file_id]), dtype=str)
        for column, header in ORDER_HEADERS.items():
            expected_cells = expected_pdf.reindex(columns=[header])[header]
            if lines_pdf[column].dtype == float:
                expected_cells = pd.to_numeric(expected_cells, errors="coerce").round(4)
            assert [None if pd.isna(cell) else cell for cell in expected_cells] == [
                None if pd.isna(value) else value for value in lines_pdf[column]
            ]


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.text('a," \r\n\\é\0'), min_size=3, max_size=3), min_size=1))
def test_csv_round_trip_preserves_records(records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert list(csv_records(buffer.getvalue().encode())) == records


def test_bill_scan_skips_blank_rows_and_uses_first_description_column(spark, tmp_path):
    headers = [header for header in BILL_HEADERS.values() if header != "Storage"]
    rows = [
        ["Parcel DESCRIPTION", "description", "Packaging", *headers],
        ["first", "second", "1.5", "Shipment Order"],
        [],
        ["N/A", ""],
        [None, "only here", "tbd", "null"],
    ]
    files = [build_inbox_row("billing", workbook({"Charges": rows, "Copy": rows}))]
    charges_df = intake.scan_billing_workbooks(
        spark, write_tables(tmp_path, inbox_files=files)
    )
    columns = ("row_no", "charge_type", "description", "packaging", "storage_fee")
    assert sorted(charges_df.select(*columns).collect()) == [
        (2, "Shipment Order", "first", 1.5, None),
        (5, None, None, None, None),
    ]


def test_report_scan_preserves_cell_positions(spark, tmp_path, output):
    sheets = {
        "Notes": [[], [None, " é "]],
        "Master Log": [["order_ID", "N/A", "tax"], [], ["'-1"]],
    }
    files = [
        build_inbox_row("reports", workbook(sheets)),
        build_inbox_row("reports", workbook({"x": [["y"]]})),
    ]
    cells_df = intake.scan_report_workbooks(
        spark, write_tables(tmp_path, inbox_files=files), output
    )
    assert sorted(cells_df.drop("store_id").collect()) == [
        (1, 1, 2, 2, "Notes", " é "),
        (1, 2, 1, 1, "Master Log", "order_ID"),
        (1, 2, 1, 3, "Master Log", "tax"),
        (1, 2, 3, 1, "Master Log", "'-1"),
    ]


def test_xlsx_cell_types_are_decoded_as_text():
    shared_strings = (
        "<si><r><t>two </t></r><r><t>runs</t></r><rPh><t>hint</t></rPh></si>"
    )
    cases = {
        '<c t="s"><v>0</v></c>': "two runs",
        '<c t="inlineStr"><is><t>a_x000D_b_x005F_x000D_</t></is></c>': "a\rb_x000D_",
        "<c><v>1.50E+3</v></c>": "1.50E+3",
        "<c><f>A1*2</f><v>7</v></c>": "7",
        '<c t="str"><f>A1</f><v>text</v></c>': "text",
        '<c t="e"><v>#REF!</v></c>': None,
        '<c t="d"><v>2026-03-30T10:15:45Z</v></c>': "2026-03-30 10:16",
    }
    content = workbook({"Tab": f"<row>{''.join(cases)}</row>"}, shared_strings)
    assert read_first_sheet(content) == [list(cases.values())]


def test_date_serials_convert_to_minute_precision_timestamps():
    styles = (
        '<numFmts><numFmt numFmtId="164" formatCode="d\\-mmm"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts><cellXfs>'
        + "".join(f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, 164, 165))
        + "</cellXfs>"
    )
    cells = [(1, "46111"), (2, "46111.99999"), (3, "46111"), (1, "59"), (1, "1e30")]
    row = (
        "<row>"
        + "".join(f'<c s="{style}"><v>{serial}</v></c>' for style, serial in cells)
        + "</row>"
    )
    assert read_first_sheet(workbook({"Tab": row}, styles=styles)) == [
        ["2026-03-30 00:00", "2026-03-31 00:00", "46111", "1900-02-28 00:00", "1e30"]
    ]
    workbook_1904 = workbook(
        {"Tab": row}, styles=styles, settings='<workbookPr date1904="1"/>'
    )
    assert read_first_sheet(workbook_1904)[0][0] == "2030-03-31 00:00"
