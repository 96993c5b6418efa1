"""Tests for writing and consolidating Excel workbooks."""

import io
from pathlib import Path
from xml.etree import ElementTree

import pytest

from tests.builders import build_archive_tables, workbook, write_tables
from tests.comparison import assert_same_rows, run_reference_query
from weekbook.operators.ledger import ENTRY_COLUMNS
from weekbook.plans import consolidation
from weekbook.plans.files import combine_files
from weekbook.plans.periods import export_period_workbooks
from weekbook.sinks.tables import StoredTable
from weekbook.sinks.workbooks import assign_workbook_names, write_workbooks
from weekbook.sources.xlsx import Workbook

LEDGER_SHEET = [
    ["order_ID", "line_item_quantity", "line_item_price"],
    ["#2", "1", "30"],
    [],
    ["#1"],
]


def read_workbook_sheets(path: Path) -> dict[str, list]:
    book = Workbook(io.BytesIO(path.read_bytes()))
    return {name: list(book.rows(part)) for name, part in book.tabs}


def build_report_file(
    content: bytes | None, file_name: str = "report.xlsx", **overrides
) -> dict:
    return {
        "folder": "reports",
        "file_name": file_name,
        "file_bytes": content,
        **overrides,
    }


@pytest.fixture
def statement(spark):
    lines = [
        (1, 2, "Gross Margin", None, None),
        (1, 1, "Gross Profit", -1.5, None),
        (1, 4, "Net Margin", 0.25, None),
        (1, 3, "- Bars", 7.0, "=check"),
    ]
    schema = "store_id long, line_no int, label string, value double, warning string"
    return spark.createDataFrame(lines, schema)


@pytest.fixture
def wanted(statement):
    return assign_workbook_names(statement.select("store_id"), "Report")


def test_consolidated_exports_match_consolidated_statements(
    spark, awkward_dir, tmp_path, output
):
    exported = (
        export_period_workbooks(spark, awkward_dir, output)
        .orderBy("period_no")
        .collect()
    )
    files = []
    for row in exported:
        folder = Path(
            output,
            "workbooks",
            f"store_id={row.store_id}",
            f"period_no={row.period_no}",
        )
        files.append(
            build_report_file(
                (folder / row.file_name).read_bytes(), store_id=row.store_id
            )
        )
    data_dir = write_tables(tmp_path, inbox_files=files)

    combined = consolidation.combined_report_from_workbooks(spark, data_dir, output)
    assert_same_rows(
        combined, run_reference_query("combined_report_from_statements", awkward_dir)
    )

    columns = ["store_id", *ENTRY_COLUMNS[:-1]]
    ledger = run_reference_query("master_ledger", awkward_dir)
    exported_keys = {(row.store_id, row.period_no) for row in exported}
    mask = [
        (row["store_id"], row["period_no"]) in exported_keys
        for row in ledger.to_pylist()
    ]
    combined_ledger = StoredTable(spark, f"{output}/combined_ledger").read()
    assert_same_rows(
        combined_ledger.select(*columns), ledger.filter(mask).select(columns)
    )


def test_consolidated_workbooks_match_consolidated_archive(spark, tmp_path, output):
    stock = [
        ["Metric", "Value"],
        ["Starting Inventory", "90"],
        [],
        ["Ending Inventory", "(4)"],
    ]
    reports = [
        ("r_2025-08-11_to_2025-08-17.xlsx", {"Financial Summary": stock}),
        (
            "r_2025-08-04_to_2025-08-10.xlsx",
            {"summary financial": stock[:2], "Master Log": [[]]},
        ),
        (
            "misc.xlsx",
            {"P&L": [["Line", "Sum"], ["Gross Revenue", "$1,000"]], "LogMaster": [[]]},
        ),
        ("notes.xlsx", {"Notes": [["Remark"]]}),
    ]
    files = [build_report_file(workbook(sheets), name) for name, sheets in reports]
    files += [build_report_file(None), build_report_file(b"made up: not a workbook")]
    data_dir = write_tables(
        tmp_path, inbox_files=files, **build_archive_tables(reports)
    )

    combined = consolidation.combined_report_from_workbooks(spark, data_dir, output)
    assert_same_rows(combined, run_reference_query("combined_report", data_dir))
    skipped = StoredTable(spark, f"{output}/skipped_reports").read()
    assert dict(skipped.select("report_id", "reason").collect()) == {
        1: "no_ledger_sheet",
        3: "no_stock_figures",
        4: "no_sheet",
        5: "missing",
        6: "unreadable",
    }


def test_all_ledger_rows_are_exported_even_without_statement(spark, tmp_path, output):
    reports = [
        ("a.xlsx", {"Master Log": LEDGER_SHEET}),
        ("b.xlsx", {"Master Log": LEDGER_SHEET[:2]}),
    ]
    data_dir = write_tables(tmp_path, **build_archive_tables(reports))
    name = "Combined_Master_Log.xlsx"
    assert sorted(
        consolidation.export_combined_workbooks(spark, data_dir, output).collect()
    ) == [
        (1, 1, name, 3, 0, None),
        (1, 2, name, 1, 0, None),
    ]
    (sheet,) = read_workbook_sheets(
        Path(output, "combined_workbooks", "store_id=1", "report_id=1", name)
    ).values()
    assert [row[:2] for row in sheet[1:]] == [
        ["a.xlsx", "#2"],
        ["a.xlsx"],
        ["a.xlsx", "#1"],
    ]


def test_combine_files_deduplicates_ledger_only_workbooks_by_key(
    spark, tmp_path, output
):
    path = tmp_path / "week.xlsx"
    path.write_bytes(workbook({"Master Log": LEDGER_SHEET}))
    assert combine_files(
        spark, [str(path)] * 2, output_dir=output, key=["order_id"]
    ).isEmpty()
    (file,) = Path(output).glob("combined_workbooks/*/*.xlsx")
    (sheet,) = read_workbook_sheets(file).values()
    assert [(row[1], row[-1]) for row in sheet[1:]] == [
        ("#2", "2"),
        (None, "2"),
        ("#1", "2"),
    ]


def test_ledger_rows_are_deduplicated_per_store(spark, tmp_path, output):
    overlap = [
        [" Line_Item_Price", "order_id", "line_item_quantity"],
        ["30.0", "#2", "1.0"],
        ["4"],
    ]
    files = [
        build_report_file(workbook({"Master Log": LEDGER_SHEET})),
        build_report_file(workbook({"Notes": [], "master log": overlap})),
        build_report_file(workbook({"Master Log": LEDGER_SHEET[:2]}), store_id=2),
        build_report_file(workbook({"Financial Summary": [["Metric", "Value"]]})),
        build_report_file(None),
    ]
    data_dir = write_tables(tmp_path, inbox_files=files)
    ledger = consolidation.combined_ledger_from_workbooks(spark, data_dir, output)
    assert sorted(
        ledger.select("file_id", "row_no", "order_id", "copies").collect()
    ) == [
        (1, 2, "#2", 2),
        (1, 3, None, 1),
        (1, 4, "#1", 1),
        (2, 3, None, 1),
        (3, 2, "#2", 1),
    ]
    skipped = StoredTable(spark, f"{output}/workbooks_without_ledger").read()
    reasons = dict(skipped.select("file_id", "reason").collect())
    assert reasons == {4: "no_ledger_sheet", 5: "missing"}
    full_ledger = consolidation.combined_ledger_from_workbooks(
        spark, data_dir, output, key=()
    )
    assert [row.copies for row in full_ledger.collect()] == [1] * 6
    assert full_ledger.dtypes == ledger.dtypes


def test_empty_archive_raises(spark, empty_dir):
    with pytest.raises(ValueError, match="no reports"):
        consolidation.combined_report(spark, empty_dir)


@pytest.mark.parametrize(("size", "tabs"), [(0, 1), (4, 1), (9, 3)])
def test_long_ledger_is_split_across_sheets(
    spark, wanted, statement, output, size, tabs
):
    ledger = spark.createDataFrame(
        [(1, n) for n in range(size)] + [(2, 0)], "store_id long, n int"
    )
    written = write_workbooks(wanted, output, ledger, statement, tab_rows=5).collect()
    assert written == [(1, "Report.xlsx", size, 4, -1.5)]
    *ledger_sheets, _ = read_workbook_sheets(
        Path(output, "store_id=1", "Report.xlsx")
    ).values()
    assert [sheet[0] for sheet in ledger_sheets] == [["n"]] * tabs
    assert max(map(len, ledger_sheets)) <= 5
    assert sorted(int(n) for sheet in ledger_sheets for (n,) in sheet[1:]) == list(
        range(size)
    )


def test_rows_are_serialized_to_xml_only_after_shuffle(
    spark, wanted, statement, output, capsys
):
    ledger = spark.createDataFrame([(1, "#1")], "store_id long, order_id string")
    write_workbooks(wanted, output, ledger, statement).explain()
    after_shuffle, _, before_shuffle = capsys.readouterr().out.partition("Exchange")
    assert "<row" in after_shuffle and "<row" not in before_shuffle


def test_reports_per_file_stats_when_one_task_writes_many_files(
    spark, configure, output
):
    configure({"spark.sql.shuffle.partitions": "1"})
    stores = spark.range(1_100).toDF("store_id")
    ledger = stores.selectExpr(
        "store_id", "explode(array_repeat('</row>', int(store_id % 20)))"
    )
    statement = stores.selectExpr(
        "store_id",
        "stack(2, 1, 'No Gross Profit', 1D, 2, 'Gross Profit', nullif(store_id, 0) * -1E5)"
        " AS (line_no, label, value)",
        "'Gross Profit' AS warning",
    )
    written = write_workbooks(
        assign_workbook_names(stores, "Report"), output, ledger, statement
    )
    assert sorted(written.collect()) == [
        (n, "Report.xlsx", n % 20, 2, n * -1e5 or None) for n in range(1_100)
    ]


def test_cells_are_typed_and_rerun_overwrites_file(spark, wanted, statement, output):
    schema = "store_id long, text string, nothing string, amount double, flag boolean"
    for text in ("first run", " <a&row;>\r\n_x0041_\x07_x0042\x00\uffff"):
        ledger = spark.createDataFrame([(1, text, None, 2.5, True)], schema)
        write_workbooks(wanted, output, ledger, statement).collect()

    (file,) = Path(output, "store_id=1").iterdir()
    assert read_workbook_sheets(file) == {
        "Master Log": [ledger.columns[1:], [text, None, "2.5", "1"]],
        "Financial Summary": [
            ["Metric", "Value", "Note"],
            ["Gross Profit", "-1.5"],
            ["Gross Margin", "N/A"],
            ["'- Bars", "7.0", "'=check"],
            ["Net Margin", "0.25"],
        ],
    }
    parts = Workbook(io.BytesIO(file.read_bytes())).parts
    assert parts.testzip() is None
    styles = ElementTree.fromstring(parts.read("xl/styles.xml"))
    format_ids = [
        style.get("numFmtId") for style in styles.iterfind("{*}cellXfs/{*}xf")
    ]
    sheet = ElementTree.fromstring(parts.read("xl/worksheets/sheet2.xml"))
    numeric_cells = [
        cell for cell in sheet.iterfind(".//{*}c") if cell.get("t") is None
    ]
    assert [format_ids[int(cell.get("s"))] for cell in numeric_cells] == [
        "164",
        "3",
        "10",
    ]
