"""Parsers for the text cells of exports, bills and reports."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from weekbook.functions import reusable

# Strings that spreadsheets and export tools write for missing values.
NULL_MARKERS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Both types overflow at 10^12, so the cast also rejects values too large to be real amounts.
AMOUNT_TYPE = "decimal(16,4)"
HIGH_PRECISION_AMOUNT_TYPE = "decimal(24,12)"

_NUMBER_PATTERN = r"^ *[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"


def text(cell: Column) -> Column:
    """Return the cell unchanged, or null if it is empty or a null marker."""
    return F.when(~cell.isin(*NULL_MARKERS), cell)


def number(cell: Column, data_type: str = AMOUNT_TYPE) -> Column:
    """Parse a plain numeric string as a decimal. Anything else, including ``$1,200``, is null."""
    # Spark would expand an exponent in the millions digit by digit, only to round the result to 0.
    underflows = (cell.contains("e") | cell.contains("E")) & (
        cell.try_cast("double") == 0
    )
    return F.when(
        cell.rlike(_NUMBER_PATTERN),
        F.when(underflows, "0").otherwise(cell).try_cast(data_type),
    )


def fine_number(cell: Column) -> Column:
    """Parse like :func:`number`, with the scale of 12 needed for stored ratios like unit costs."""
    return number(cell, HIGH_PRECISION_AMOUNT_TYPE)


def flag(cell: Column) -> Column:
    """Parse a boolean: true for ``true`` (case-insensitive), false for anything else."""
    return folded(cell).eqNullSafe("true")


@reusable
def heading_place(heading: str) -> Column:
    """Return a header's first 0-based index in ``headings``, or -1, which reads as a null cell."""
    return (F.array_position("headings", heading) - 1).cast("int")


@reusable
def cell_at(place: str, read: Callable[[Column], Column]) -> Column:
    """Apply ``read`` to ``cells`` at the index in column ``place``, aliased to that column."""
    return read(F.get("cells", place)).alias(place)


def trimmed(cell: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only plain spaces."""
    return F.btrim(cell, F.lit(WHITESPACE))


def folded(cell: Column | str) -> Column:
    """Trim and lowercase text so that manually entered values can be compared."""
    return F.lower(trimmed(cell))


def null_if_empty(cell: Column) -> Column:
    """Replace an empty string with null."""
    return F.nullif(cell, F.lit(""))


def contains_all(cell: Column, *substrings: str) -> Column:
    """Check whether the text contains all of the substrings."""
    condition = F.lit(True)
    for substring in substrings:
        condition &= cell.contains(substring)
    return condition


def contains_any(cell: Column, *substrings: str) -> Column:
    """Check whether the text contains at least one of the substrings."""
    condition = F.lit(False)
    for substring in substrings:
        condition |= cell.contains(substring)
    return condition
