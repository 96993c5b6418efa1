"""Randomly generated edge-case tables. All text is synthetic, and much is deliberately malformed.

Values are drawn from small pools, so ties, duplicates, zero sums and band boundaries are common.
The data is skewed: one order holds about a third of all lines.
"""

from pathlib import Path
from random import Random

from tests.builders import write_tables
from weekbook.functions.charges import FEES
from weekbook.operators.statement import PERIOD_STATEMENT
from weekbook.sources.layouts import LEDGER_CELL_PARSERS, SAVED_SUMMARIES

WEEKS = [12, 13, 14, 15, 17, 22, 27]
INVALID_NUMBERS = [
    None,
    "",
    "N/A",
    "tbd",
    "$5",
    "1,200",
    "\t5",
    "5\n",
    "\u0665",
    "1e12",
    "NaN",
    "inf",
    "5d",
]
AMOUNTS = [
    "0",
    "0.01",
    "5",
    " 7.5 ",
    "-3",
    "+12.345",
    "1.00005",
    "2.85E1",
    "30.",
    ".99",
    "700",
]
QUANTITIES = ["1", "1.0", "2", "2", "3", "0", "-1", "0.5", "2.5", "24"]
PRICES = [
    "-1",
    "0",
    "4.99",
    "5",
    "6.49",
    "6.5",
    "20",
    "20.01",
    "30",
    "100",
    "250",
    "300",
    "500",
]
ORDER_NAMES = [
    "#1",
    "#2",
    "#3",
    "#4",
    "#10",
    "#a",
    "#A",
    "#\uff5e",
    "#\U0001f600",
    "5",
    " #6 ",
    "NA",
]
SOURCES = [
    "web",
    "Web",
    "quick_sale",
    "sales_team",
    "\xa0Sales_Team\t",
    " ",
    "null",
    None,
]
EMAILS = [
    "a@example.com",
    " A@example.com",
    "b@example.com",
    "sent to sales team ",
    "\xa0",
    None,
]
TEXTS = [
    'say "hi", twice',
    "two\nlines",
    "carriage\r\nreturn",
    " padded ",
    "back\\slash\\",
    "<&>",
]
PAYMENT_TIMESTAMPS = [
    "2025-12-31 23:30:00 -0600",
    "2026-01-01 00:30:00 +0530",
    "2026-01-05 14:03:09 -0000",
    "2026-02-16 12:00:00 +1400",
    "2026-02-30 10:00:00 -0600",
    "2026-01-05 24:00:00 -0600",
    "2026-01-05",
    None,
]
BILL_DATES = ["2026-01-05", "2026-01-01 09:30", "2026-02-16", "2026-02-17"]
BILL_DATES += ["2026-13-01", "2026-1-5", None]
CHARGE_TYPES = ["Shipment Order"] * 12 + [
    "SHIPMENT ORDER",
    "Shipment Order ",
    "Storage",
    "N/A",
    "",
    None,
]
DESCRIPTIONS = [
    "GTM stock",
    "Sales Team",
    "sales_team",
    "MARKETING",
    "sales-team",
    "gift",
    None,
]
BILL_FILE_NAMES = [
    "1.5.26 to 1.11.26",
    "01.12.26TO1.5.26",
    "2.30.26 to 3.5.26",
    "bill.xlsx",
    None,
]
REPORT_FILE_NAMES = [
    "r_2025-08-04_to_2025-08-10.xlsx",
    "r 2025-08-11 TO 2025-08-17.xlsx",
    "r_2025-08-08_to_2025-09-30.xlsx",
    "r_2025-10-06_to_2025-10-12.xlsx",
    "r_2025-08-25_to_2025-08-18.xlsx",
    "r_2025-02-30_to_2025-03-08.xlsx",
    "r_2025-07-01_to_2025-07-99.xlsx",
    "undated.xlsx",
]
SHEET_NAMES = [
    "Master Log",
    "LOG master 2025-06-02to2025-06-08",
    "master log financial summary",
]
SHEET_NAMES += [
    "Financial Summary",
    "summary, financial 2025-13-01_to_2025-06-08",
    "P&L",
    "Notes",
]
STATEMENT_HEADERS = [["Metric", "Value", "Note"]] * 3 + [
    ["Line", None],
    ["Metric"],
    [],
    None,
]
STATEMENT_HEADERS += [["value", "METRIC no", " Metric ", "Actual Value"]]
LABELS = [line.label for lines in PERIOD_STATEMENT.values() for line in lines]
LABELS += ["Cases Sold", "Bars Sold (single)", "Total POS Bars", "Bars left (3PL)"]
LABELS += ["-", "N/A", "--x"]
VALUES = ["0", "12.9", "-7", "$1,200.50", "($12.00)", " (\xa05%) ", "25%"]
VALUES += ["(-3)", "((1))", "%", "()"]


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write edge-case data for every table except the inbox."""
    rng = Random(seed)
    choice = rng.choice

    def make_cell(pool: list) -> str | None:
        return choice(INVALID_NUMBERS) if rng.random() < 0.12 else choice(pool)

    def make_period_key() -> dict:
        return {"store_id": choice([1, 1, 1, 2, 3, 4]), "period_no": choice(WEEKS)}

    def make_order_name() -> str | None:
        return choice([*ORDER_NAMES, None, f"#{rng.randrange(100, 200)}"])

    def make_order_line() -> dict:
        amount_cols = ("subtotal", "discount_amount", "shipping", "taxes", "total")
        row = make_period_key() | {name: make_cell(AMOUNTS) for name in amount_cols}
        row |= {
            "order_name": make_order_name(),
            "email": choice(EMAILS + TEXTS),
            "paid_at": choice(PAYMENT_TIMESTAMPS),
        }
        row |= {
            "lineitem_quantity": make_cell(QUANTITIES),
            "lineitem_price": make_cell(PRICES),
        }
        hot_key = {"store_id": 1, "period_no": 13, "order_name": "#1"}
        return (
            row
            | {"order_source": choice(SOURCES)}
            | (hot_key if rng.random() < 1 / 3 else {})
        )

    def make_charge(charge_id: int) -> dict:
        amount_cols = (*FEES, "total_price", "custom_discount", "total_tax")
        row = make_period_key() | {
            name: make_cell(AMOUNTS) if rng.random() < 0.6 else None
            for name in amount_cols
        }
        row |= {
            "store_order_number": choice(
                [make_order_name(), make_order_name(), "#5", "6\t", "None", None]
            )
        }
        row |= {
            "order_code": choice([*ORDER_NAMES, *TEXTS, None]),
            "description": choice(DESCRIPTIONS),
        }
        row |= {
            "order_date": choice(BILL_DATES),
            "actual_shipment_date": choice(BILL_DATES),
        }
        row |= {
            "total_quantity": make_cell(QUANTITIES),
            "charge_type": choice(CHARGE_TYPES),
        }
        return row | {"charge_id": charge_id}

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return [row for row in rows for _ in range(choice([1, 1, 1, 2, 3]))]

    def make_period_input() -> dict:
        input_cols = (
            "starting_inventory",
            "payment_processing_fee",
            "pos_bars",
            "tot_pos_bars",
        )
        return (
            make_period_key()
            | {n: make_cell(AMOUNTS) for n in input_cols}
            | {"billing_file": choice(BILL_FILE_NAMES)}
        )

    def make_ledger_cell(header: str | None) -> str | None:
        pack_types = ["box", "bar", "case", "Box", "", None]
        pools = {
            "order_id": ORDER_NAMES,
            "email": EMAILS,
            "source": SOURCES,
            "order_date": PAYMENT_TIMESTAMPS,
        }
        pools |= {"box_or_bar": pack_types, "box_or_bar_or_case": pack_types}
        pools |= {"line_item_quantity": QUANTITIES}
        pools |= {"exclude_from_bars_sold": ["True", " TRUE\xa0", "false", "1"]}
        return make_cell(
            pools.get((header or "").strip().lower(), [*AMOUNTS, "17.620101590106007"])
        )

    def make_saved_ledger_row() -> dict:
        cells = {name: make_ledger_cell(name) for name in LEDGER_CELL_PARSERS}
        return make_period_key() | cells | {"order_source": cells["source"]}

    def make_statement_row() -> list | None:
        def make_label() -> str:
            return choice(["{}", "{}", "'{}", " {}\xa0"]).format(
                choice([str, str.upper])(choice(LABELS))
            )

        cells = [
            make_label(),
            make_cell(VALUES + AMOUNTS),
            make_label(),
            make_cell(VALUES),
        ]
        return choice([cells] * 8 + [cells[:1], [], None])

    sheets, rows = [], []
    for sheet_id in range(1, 110):
        name = choice(SHEET_NAMES)
        if name.lower().endswith(("log", "08")) and "financial" not in name:
            headers = rng.sample(
                [*LEDGER_CELL_PARSERS, " Order_ID", "TOTAL", "other", None], 17
            )
            cells = [
                [make_ledger_cell(h) for h in headers[: choice([17, 17, 5])]]
                for _ in range(8)
            ]
        else:
            headers = choice(STATEMENT_HEADERS)
            cells = [[None]] * choice([0, 0, 49]) + [
                make_statement_row() for _ in range(choice([0, 9, 60]))
            ]
        sheet = {
            "report_id": rng.randint(1, 44),
            "sheet_name": name,
            "headings": headers,
        }
        sheets.append(sheet)
        rows += [{"sheet_id": sheet_id, "cells": row} for row in cells]

    corrections = [
        make_charge(n) | {"revision": choice([1, 2]), "store_id": choice([1, 6])}
        for n in range(40)
    ]
    return write_tables(
        folder,
        order_lines=add_duplicates([make_order_line() for _ in range(350)])
        + [{"store_id": 5}],
        warehouse_charges=add_duplicates([make_charge(n) for n in range(400)])
        + [{"store_id": 7, "charge_type": "shipment order"}],
        corrected_charges=add_duplicates(corrections),
        sample_reviews=[
            {"charge_id": rng.randrange(400), "is_sendout": choice([True, False, None])}
            for _ in range(500)
        ],
        period_inputs=[make_period_input() for _ in range(50)]
        + [
            {
                "store_id": 7,
                "starting_inventory": "0",
                "payment_processing_fee": "1.005",
            }
        ],
        saved_ledger=[make_saved_ledger_row() for _ in range(120)],
        saved_summaries=[
            make_period_key()
            | {name: make_cell(AMOUNTS) for name in SAVED_SUMMARIES.cells}
            for _ in range(40)
        ],
        report_files=[
            {
                "store_id": choice([1, 1, 1, *range(12)]),
                "file_name": choice(REPORT_FILE_NAMES),
            }
            for _ in range(42)
        ],
        report_sheets=sheets,
        report_rows=rows,
    )
