"""Predicates that identify a report's sheets by ``sheet_name``, ``headings`` or row content."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from weekbook.functions.cells import contains_all

# Maximum number of rows to scan for a revenue line in an unnamed sheet.
MAX_SCANNED_ROWS = 50


def has_ledger_name() -> Column:
    """Check whether the sheet name identifies the ledger."""
    return contains_all(F.lower("sheet_name"), "master", "log")


def has_statement_name() -> Column:
    """Check whether the sheet name identifies the financial statement."""
    return contains_all(F.lower("sheet_name"), "financial", "summary")


def has_metric_header() -> Column:
    """Check whether any header contains ``metric``, which suggests a column of statement labels."""
    return F.exists("headings", lambda header: F.lower(header).contains("metric"))


def is_revenue_line(cells: Column | str) -> Column:
    """Check whether the row's first cell looks like a statement's gross revenue label."""
    return F.lower(F.get(cells, 0)).contains("gross revenue")
