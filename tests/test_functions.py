"""Edge case tests for the column functions."""

import sys
import unicodedata
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from weekbook import CURRENT_RULES, LEGACY_RULES
from weekbook.functions import amounts, cells, dates, labels, packs
from weekbook.functions.charges import shipment_cost


@pytest.fixture
def check(spark):
    """Assert that a column function maps each input, or tuple of inputs, to its expected value."""

    def assert_cases(function, cases: dict, schema: str = "cell string") -> None:
        inputs = [key if isinstance(key, tuple) else (key,) for key in cases]
        df = spark.createDataFrame(inputs, schema)
        results = df.select(function(*map(F.col, df.columns))).collect()
        assert dict(zip(cases, (result for (result,) in results))) == cases

    return assert_cases


def test_only_exact_null_markers_become_null(check):
    unchanged = {text: text for text in (" ", "N/A ", "none", "Nan", "0")}
    check(
        cells.text, dict.fromkeys([None, "", "N/A", "#N/A N/A", "-1.#QNAN"]) | unchanged
    )


def test_numeric_strings_parse_to_exact_decimals(check):
    cases = {
        "1.0": "1",
        " +4.25 ": "4.25",
        ".99": "0.99",
        "30.": "30",
        "2.85E1": "28.5",
    }
    cases |= {
        "-0.00005": "-0.0001",
        "999999999999.9999": "999999999999.9999",
        "1e-30": "0",
    }
    cases |= {
        "1E00001": "10",
        "3E+00001": "30",
        "1e-99999999": "0",
        "0e99999999999": "0",
    }
    check(cells.number, {text: Decimal(value) for text, value in cases.items()})


def test_invalid_or_out_of_range_numbers_parse_to_null(check):
    invalid = [
        "tbd",
        "$18.40",
        "1,240.00",
        "(3.10)",
        "-",
        ".",
        "1e12",
        "NaN",
        "1f",
        "\t1",
        "1\n",
    ]
    too_large = ["1e99999999", "1e99999999999", "1E00012"]
    check(cells.number, dict.fromkeys([None, "", "\u0663", *too_large, *invalid]))


def test_trimming_removes_unicode_whitespace(check):
    separators = (
        c for c in map(chr, range(sys.maxunicode)) if unicodedata.category(c)[0] == "Z"
    )
    assert set(cells.WHITESPACE) == {*separators, *"\t\n\v\f\r\x85"}
    check(
        cells.trimmed, {"\xa0\t a b\u3000\n": "a b", "\u202f": "", "\u200bà": "\u200bà"}
    )


def test_price_band_bounds_are_exclusive(check):
    def make_classifier(rules):
        return lambda cell: packs.classify_pack(cells.number(cell), rules.line_bands)

    current_cases = {
        "-1": "bar",
        "6.49": "bar",
        "20.01": "box",
        "30": "box",
        "300": "case",
    }
    unclassified = ["6.5", "10", "20", "100", "150", "250", "500", "abc", None]
    check(make_classifier(CURRENT_RULES), current_cases | dict.fromkeys(unclassified))
    check(
        make_classifier(LEGACY_RULES),
        {"4.99": "bar", "5": None, "20": None, "150": "box", "300": "box"},
    )


def test_legacy_samples_are_classified_by_unit_price(check):
    unclassified = [(40, 2), (20, 2), (5, 0), (5, -1), (None, 1)]
    check(
        lambda price, quantity: packs.classify_sample(price, quantity, LEGACY_RULES),
        {(42, 2): "box", (18, 2): "bar"} | dict.fromkeys(unclassified),
        "price int, quantity int",
    )


def test_null_pack_or_quantity_converts_to_zero_bars(check):
    cases = {
        ("case", 2): 336,
        ("box", -2): -14,
        ("bar", 3): 3,
        (None, 2): 0,
        ("box", None): 0,
    }
    check(packs.to_base_units, cases, "pack string, quantity int")


def test_cost_of_goods(check):
    check(packs.line_cogs, {1: pytest.approx(2.517157370015144), 0: 0}, "bars int")
    check(
        packs.total_cogs,
        {7924: Decimal("19945.955"), 15848: Decimal("39891.91")},
        "bars int",
    )


def test_shipment_cost_without_fees_is_null_or_zero_under_legacy_rules(check):
    schema = "handling_fee int, total_shipping_cost int, packaging int"
    check(
        lambda *_: shipment_cost(), {(2, None, 1): 3, (None, None, None): None}, schema
    )
    check(
        lambda *_: shipment_cost(LEGACY_RULES),
        {(2, None, 1): 3, (None, None, None): 0},
        schema,
    )


def test_totals_are_exact_regardless_of_partitioning(spark):
    amount = (F.col("id") * Decimal("0.0007") + Decimal("999999000000.1")).cast(
        cells.AMOUNT_TYPE
    )
    expected = sum(range(200_000)) * Decimal("0.0007") + 200_000 * Decimal(
        "999999000000.1"
    )
    for num_partitions in (1, 13):
        df = spark.range(200_000, numPartitions=num_partitions)
        assert df.agg(amounts.total(amount)).first() == (expected,)


def test_parses_payment_dates_in_local_time_and_utc(check):
    late = "2025-12-31 23:30:00 -0600"
    early = "2026-01-01 05:29:59 +0530"
    invalid = dict.fromkeys(
        [
            "2026-02-30 10:00:00 -0600",
            "2026-01-05 24:00:00 -0600",
            "2026-01-05",
            "pending",
        ]
    )
    check(dates.paid_day, {late: date(2025, 12, 31), early: date(2026, 1, 1)} | invalid)
    check(
        dates.paid_day_utc,
        {late: date(2026, 1, 1), early: date(2025, 12, 31)} | invalid,
    )


def test_report_name_uses_billing_period_from_file_name(check):
    check(
        lambda path: dates.report_name(*dates.parse_billing_period(path)),
        {"a/Bill 11.17.25 TO 11.23.25.xlsx": "Period_Report_2025-11-17_to_2025-11-23"}
        | dict.fromkeys(["2.30.25 to 3.5.25", "bill.xlsx", None], "Period_Report"),
    )


def test_sheet_name_dates_take_precedence_over_file_name_dates(check):
    file_name = "R_2025-11-17_to_2025-11-23.xlsx"
    check(
        lambda sheet, file: dates.format_period_label(
            *dates.parse_report_period(sheet, file)
        ),
        {
            ("Master Log", file_name): "11/17/25-11/23/25",
            (None, file_name): "11/17/25-11/23/25",
            ("2025-01-06to2025-01-12", file_name): "01/06/25-01/12/25",
            ("2025-02-30to2025-03-05", file_name): None,
            (None, "misc.xlsx"): None,
        },
        "sheet string, file string",
    )


def test_parses_accounting_numbers(check):
    cases = {"$1,200.50": Decimal("1200.5"), " ($\xa012) ": -12, "(-3)": 3}
    cases |= dict.fromkeys(["N/A", "", "(1", "((1))", "5%%", None])
    percent_cases = {"25%": Decimal("0.25"), "(5%)": Decimal("-0.05")}
    check(labels.parse_accounting_number, cases | percent_cases)
    check(
        lambda cell: labels.parse_accounting_number(cell, False), cases | {"25%": None}
    )


def test_leading_apostrophe_escapes_label_sign(check):
    cases = {
        " - COGS\xa0": "cogs",
        "'- COGS": "'- cogs",
        "--x": "-x",
        "+": None,
        "N/A": None,
    }
    check(labels.normalize_label, cases)
    check(
        labels.escape_formula,
        {"=A1": "'=A1", "- COGS": "'- COGS", "a-b": "a-b", "": ""},
    )


def test_formatting_rounds_half_away_from_zero_without_negative_zero(check):
    check(
        lambda label, value: labels.format_metric_value(
            value, labels.infer_value_kind(label)
        ),
        {
            ("Revenue", 1234.505): "$1,234.51",
            ("- COGS", -1.005): "-$1.01",
            ("Gross Profit", -0.004): "$0.00",
            ("Gross Margin", -12.16425): "-1216.43%",
            ("Gross Margin", None): "N/A",
            ("Bars left at 3PL", -14400.0): "-14,400",
        },
        "label string, value double",
    )
