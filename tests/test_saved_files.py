"""Tests for rebuilding reports from saved CSV files, using synthetic valid and malformed data."""

from decimal import Decimal

import pyarrow as pa
import pytest

from tests.builders import build_bill_file
from weekbook.plans.files import report_from_saved_files, summary_from_files
from weekbook.sinks.tables import StoredTable, save_table
from weekbook.sources.decoding import ROWS_PER_BLOCK, _decode_partition
from weekbook.sources.saved import LEDGERS, SAVED_FORMATS

# The first order was manually corrected from two boxes for 60 to three for 90.
LEDGER_CSV = """\
total,note,bar_cogs,box_or_bar_or_case,tax,total_bars_sold, Line_Item_Quantity ,shipping,source,\
exclude_from_bars_sold,total_shipping_cost
100,"was 70, see mail",42,box,1,21,3,9,web,False,8
20,,10,bar,0,5,5,0,quick_sale,False,
tbd,,$4,bar,0,junk,,0,web,False,
0,,0,box,0,14,2,0,sales_team, TRUE ,6
"""
LEGACY_LEDGER_CSV = (
    "order_ID,box_or_bar,line_item_quantity,total_bars_sold,bar_cogs\n#1,box,1,7,14\n"
)
SUMMARY_CSV = """\
Weekly_Ending_Inventory_Bars,Boxes_Sold_This_Week,Gross_Revenue,COGS_Total,Bars_Sold_This_Week,\
Shipping_Collected,Starting_Inventory_Bars,Taxes_Collected,Total_Inventory_Sold_Bars,\
Shipping_Costs_Total
16,2,80,38,5,9,35,1,19,20
"""


@pytest.fixture
def save(tmp_path):
    def write_file(name: str, content: str) -> str:
        (tmp_path / name).write_text(content)
        return str(tmp_path / name)

    return write_file


def test_manual_correction_is_reflected_in_recomputed_statement(spark, save, output):
    ledger_path = save("ledger.csv", LEDGER_CSV)
    summary_path = save("summary.csv", SUMMARY_CSV)
    files_by_period = {
        "1:1": (ledger_path, summary_path),
        "2:7": (
            save("old.csv", LEGACY_LEDGER_CSV),
            save("bare.csv", "Gross_Revenue\n30\n5"),
        ),
        "3:1": (save("cut.csv", 'total\n"1'), summary_path),
        "3:2": (ledger_path, f"{summary_path}.lost"),
        "3:3": (ledger_path, save("empty.csv", "Gross_Revenue")),
    }
    ledger_paths, summary_paths = zip(*files_by_period.values())
    report_df = report_from_saved_files(
        spark,
        periods=list(files_by_period),
        ledger_files=ledger_paths,
        summary_files=summary_paths,
        pos_bars=3,
        output_dir=output,
    )
    statements = {}
    for row in report_df.orderBy("line_no").collect():
        statements.setdefault((row.store_id, row.period_no, row.basis), []).append(row)
    assert {key[:2] for key in statements} == {(1, 1), (2, 7)}

    def get_values(*key) -> list:
        return [row.value for row in statements[key]]

    def get_warnings(*key) -> dict:
        return {row.line_no: row.warning for row in statements[key] if row.warning}

    assert get_values(1, 1, "saved") == [
        *(80, 9, 89, 1, -38, -20, 31, 31 / 89),
        *(35, 0, 2, 5, 0, 14, 5, 19, 35, -19, 16),
        *(14, 17, 5, 12, 16, -14, 2),
    ]
    assert get_warnings(1, 1, "saved") == {14: "Mismatch: master-derived bars=21"}
    assert get_values(1, 1, "recomputed") == [
        *(110, 9, 119, 1, -52, -20, 47, 47 / 119),
        *(35, 0, 3, 5, 0, 21, 5, 26, 35, -26, 9),
        *(14, 17, 5, 12, 9, -14, -5),
    ]
    assert get_warnings(1, 1, "recomputed") == {26: "Negative at 3PL: -5"}
    assert get_values(2, 7, "saved")[:8] == [35, 0, 35, 0, -14, 0, 21, 0.6]
    assert get_values(2, 7, "recomputed")[:11] == [
        0,
        0,
        0,
        0,
        -14,
        0,
        -14,
        None,
        0,
        0,
        1,
    ]

    def read_table(name: str):
        return StoredTable(spark, f"{output}/reloaded/{name}").read()

    assert sorted(read_table("periods_skipped").collect()) == [
        (3, 1, "unreadable", "ok"),
        (3, 2, "ok", "missing"),
        (3, 3, "ok", "empty"),
    ]
    assert sorted(
        row.revenue for row in read_table("recomputed_summaries").collect()
    ) == [0, 110]
    assert read_table("ledger").count() == 5


def test_small_files_are_decoded_into_few_batches_of_bounded_size():
    contents = [b"total\n%d" % number for number in range(600)]
    contents += [
        None,
        b'total\n"1',
        b"total" + b"\n5" * 3 * ROWS_PER_BLOCK,
        b"total\n6",
    ]
    metadata = {
        "store_id": 1,
        "period_no": 1,
        "folder": LEDGERS,
        "file_name": "ledger.csv",
    }
    files = [
        metadata | {"file_id": n, "file_bytes": content}
        for n, content in enumerate(contents)
    ]
    decoded = _decode_partition(
        SAVED_FORMATS, None, [pa.RecordBatch.from_pylist(files)]
    )
    batches = [batch.to_pylist() for batch in decoded]
    assert len(batches) <= 5
    assert all(
        sum(len(block["rows"] or ()) for block in batch) < 2 * ROWS_PER_BLOCK
        for batch in batches
    )
    blocks = [block for batch in batches for block in batch]
    assert [
        (block["file_id"], block["problem"], block["rows"]) for block in blocks
    ] == [
        *((number, None, [[str(number)]]) for number in range(600)),
        (600, "missing", None),
        (601, "unreadable", None),
        *[(602, None, [["5"]] * ROWS_PER_BLOCK)] * 3,
        (603, None, [["6"]]),
    ]


def test_ledger_write_temporarily_lowers_codegen_method_limit(
    spark, save, configure, monkeypatch
):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    configure({conf_key: "65535"})
    limits_by_table = {}

    def save_table_spy(df, path, **options):
        limits_by_table[path.rpartition("/")[2]] = spark.conf.get(conf_key)
        return save_table(df, path, **options)

    monkeypatch.setattr("weekbook.plans.reloading.save_table", save_table_spy)
    ledger = save("ledger.csv", LEDGER_CSV)
    summary = save("summary.csv", SUMMARY_CSV)
    report_from_saved_files(
        spark, periods=["1:1"], ledger_files=[ledger], summary_files=[summary]
    )
    assert (limits_by_table["ledger"], spark.conf.get(conf_key)) == ("8000", "65535")


def test_builds_summary_from_saved_ledger_and_bill(spark, save, tmp_path):
    bill_path = tmp_path / "bill.xlsx"
    bill_path.write_bytes(
        build_bill_file([{"charge_type": "Storage", "storage_fee": "4"}])["file_bytes"]
    )
    (summary,) = summary_from_files(
        spark,
        save("ledger.csv", LEDGER_CSV),
        str(bill_path),
        starting_inventory=35,
        payment_processing_fee=Decimal(2),
    ).collect()
    assert (
        summary.fulfilment_cost,
        summary.gross_profit,
        summary.ending_inventory,
    ) == (20, 47, 9)
