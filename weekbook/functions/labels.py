"""Parsing and display formatting of financial statement labels and values."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from weekbook.functions.cells import (
    HIGH_PRECISION_AMOUNT_TYPE,
    contains_any,
    fine_number,
    folded,
    null_if_empty,
    text,
    trimmed,
)

NOT_AVAILABLE = "N/A"

# Label keywords that identify a statement line as a monetary amount.
MONEY_KEYWORDS = ("revenue", "tax", "cogs", "shipping", "profit", "cost")

_PARENTHESIZED_PATTERN = r"(?s)^\p{IsWhite_Space}*\((.*)\)\p{IsWhite_Space}*\z"


def normalize_label(label: Column) -> Column:
    """Build a lookup key from a label: drop one leading sign, trim and lowercase; null if empty.

    A leading apostrophe is preserved, because it is all that distinguishes the deduction
    ``'- Total Inventory Sold`` from the positive line of the same name.
    """
    return null_if_empty(
        folded(F.regexp_replace(text(label), r"^\p{IsWhite_Space}*[+-]", ""))
    )


def parse_accounting_number(cell: Column, percentages: bool = True) -> Column:
    """Parse values like ``$1,200.50``, ``($12.00)`` and optionally ``25%``; null for other text."""
    sign = F.when(cell.rlike(_PARENTHESIZED_PATTERN), Decimal(-1)).otherwise(Decimal(1))
    cleaned = trimmed(
        F.translate(
            F.regexp_replace(cell, _PARENTHESIZED_PATTERN, "$1"), "$,\u00a0", ""
        )
    )
    value = fine_number(cleaned)
    if percentages:
        fraction = fine_number(F.regexp_replace(cleaned, r"%\z", "")) * Decimal("0.01")
        value = F.when(cleaned.endswith("%"), fraction).otherwise(value)
    return F.coalesce(
        fine_number(cell), (sign * value).cast(HIGH_PRECISION_AMOUNT_TYPE)
    )


def escape_formula(label: Column) -> Column:
    """Prefix the text with an apostrophe if a spreadsheet would interpret it as a formula."""
    return F.regexp_replace(label, r"^[=+-]", "'$0")


def infer_value_kind(label: Column) -> Column:
    """Infer a line's display format from its label: ``percent``, ``money`` or ``count``."""
    lower_label = F.lower(label)
    return (
        F.when(lower_label.contains("margin"), "percent")
        .when(contains_any(lower_label, *MONEY_KEYWORDS), "money")
        .otherwise("count")
    )


def format_metric_value(value: Column, kind: Column) -> Column:
    """Format a value as ``-$1,234.50``, ``12.50%`` or ``14,400``, rounding half away from zero."""
    decimal_value = value.cast("decimal(33,12)")

    def with_sign(rounded: Column, *parts: Column) -> Column:
        return F.concat(F.when(rounded < 0, "-").otherwise(""), *parts)

    money = F.round(decimal_value, 2)
    percent = F.round(decimal_value * 100, 2)
    count = F.round(decimal_value, 0)
    return (
        F.when(value.isNull(), NOT_AVAILABLE)
        .when(
            kind == "money",
            with_sign(money, F.lit("$"), F.format_number(F.abs(money), 2)),
        )
        .when(
            kind == "percent",
            with_sign(percent, F.abs(percent).cast("string"), F.lit("%")),
        )
        .otherwise(with_sign(count, F.format_number(F.abs(count), 0)))
    )
