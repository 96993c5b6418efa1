"""End-to-end CLI tests, from raw input files to a consolidated workbook."""

from functools import partial
from pathlib import Path

import pytest

from tests.builders import build_bill_file, build_export_file, line, write_tables
from tests.test_workbooks import read_workbook_sheets
from tests.test_worked_example import CHARGES, LINES
from weekbook.cli import build_parser, main
from weekbook.jobs import JOBS
from weekbook.sinks.tables import StoredTable


def test_builds_and_combines_weekly_reports_from_files(spark, tmp_path, output):
    weeks = {
        "11.17.25 to 11.23.25": (LINES[:6], CHARGES[:11], "1 1000 5 0 0"),
        "11.24.25 to 11.30.25": (LINES[6:], CHARGES[11:], "2 782 2 20 28"),
    }
    options = "period-no starting-inventory payment-processing-fee pos-bars tot-pos-bars".split()
    for date_range, (lines, charges, option_values) in weeks.items():
        orders_path = tmp_path / f"orders [{date_range}].csv"
        bill_path = tmp_path / f"entrepôt 100% {date_range}.xlsx"
        orders_path.write_bytes(build_export_file(lines)["file_bytes"])
        bill_path.write_bytes(build_bill_file(charges)["file_bytes"])
        cli_args = (
            f"--{option}={value}"
            for option, value in zip(options, option_values.split())
        )
        main(
            [
                "report_from_files",
                str(orders_path),
                str(bill_path),
                "--output-dir",
                output,
                *cli_args,
            ]
        )

    reports = sorted(Path(output).glob("workbooks/*/*/*.xlsx"), reverse=True)
    assert reports[0].name == "Period_Report_2025-11-24_to_2025-11-30.xlsx"
    main(
        [
            "combine_files",
            *map(str, reports),
            str(tmp_path / "lost.xlsx"),
            "--output-dir",
            output,
        ]
    )

    sheets = read_workbook_sheets(
        Path(output, "combined_workbooks", "store_id=1", "Combined_Period_Report.xlsx")
    )
    values = {label: float(value) for label, value in sheets["Financial Summary"][1:]}
    assert (values["Gross Revenue"], values["Bars Remaining at 3PL"]) == (557, 736)
    assert len(sheets["Master Log"]) == 1 + 12
    skipped_df = StoredTable(spark, f"{output}/skipped_reports").read()
    assert skipped_df.select("file_name", "reason").collect() == [
        ("lost.xlsx", "missing")
    ]


def test_builds_each_ledger_type_from_files(spark, tmp_path):
    orders_path = tmp_path / "orders.csv"
    bill_path = tmp_path / "bill.xlsx"
    orders_path.write_bytes(build_export_file(LINES[:6])["file_bytes"])
    build_ledger = partial(JOBS["ledger_from_files"], spark, str(orders_path))
    with pytest.raises(ValueError, match="bill.xlsx: missing"):
        build_ledger(str(bill_path))
    bill_path.write_bytes(build_bill_file(CHARGES[:11])["file_bytes"])
    ledgers = (
        build_ledger(),
        build_ledger(str(bill_path)),
        build_ledger(str(bill_path), shipped_only=True),
    )
    assert [df.count() for df in ledgers] == [6, 9, 8]

    orders_path.write_text("Lineitem quantity,Lineitem price\n2,30")
    assert build_ledger().select("order_id", "total_bars_sold").collect() == [
        (None, 14)
    ]
    with pytest.raises(ValueError, match="orders.csv: missing_column"):
        build_ledger(str(bill_path))


def test_passes_options_to_job_and_saves_results(spark, small_dir, output, capsys):
    main(["worst_orders", small_dir, "--places", "2", "--save", output, "--show", "0"])
    assert {row.place for row in StoredTable(spark, output).read().collect()} == {1, 2}
    main(["show_table", output])
    assert "share_of_losses" in capsys.readouterr().out


def test_loads_rules_from_file(spark, tmp_path, output):
    rules_path = tmp_path / "rules.toml"
    rules_path.write_text(
        'batch_cost = 250\nbatch_bars = 100\nline_bands = [{ pack = "case", above = 9.99 }]'
    )
    data_dir = write_tables(tmp_path, order_lines=[line("#1", 2, 10)])
    main(["order_margins", data_dir, "--rules", str(rules_path), "--save", output])
    assert StoredTable(spark, output).read().first().cogs == 2 * 168 * 2.5


def test_invalid_amount_is_a_usage_error():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["audit_order_sample", "data", "--interval", "much"])


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
