"""Date parsing and formatting for cells and file names.

Strings are validated against a regex and then cast, so results do not depend on the session's
time zone or time parser policy.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_PREFIX = "Period_Report"

# Date range formats in the names of warehouse bills (1.5.26 to 1.11.26) and reports
# (2026-01-05_to_2026-01-11).
BILL_PERIOD_PATTERN = r"(?i)(\d{1,2}\.\d{1,2}\.\d{2})\s*to\s*(\d{1,2}\.\d{1,2}\.\d{2})"
REPORT_PERIOD_PATTERN = r"(?i)(\d{4}-\d{2}-\d{2})\s*_?to\s*_?(\d{4}-\d{2}-\d{2})"

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_HOUR_PATTERN = r"(?:[01]\d|2[0-3])"
_PAYMENT_TIMESTAMP_PATTERN = (
    rf"^{_DATE_PATTERN} {_HOUR_PATTERN}:[0-5]\d:[0-5]\d [+-]{_HOUR_PATTERN}[0-5]\d\z"
)
_BILL_TIMESTAMP_PATTERN = rf"^{_DATE_PATTERN}(?: {_HOUR_PATTERN}:[0-5]\d)?\z"
_MINUTES_PER_DAY = 24 * 60


def paid_day(paid_at: Column) -> Column:
    """Return the local date of a timestamp like ``2026-01-05 14:03:09 -0600``; null if invalid."""
    return _parse_date_prefix(paid_at, _PAYMENT_TIMESTAMP_PATTERN)


def paid_day_utc(paid_at: Column) -> Column:
    """Return the UTC date of a payment timestamp by applying its offset; null if invalid."""

    def parse_field(start: int) -> Column:
        return F.substring(paid_at, start, 2).try_cast("int")

    offset_sign = F.when(F.substring(paid_at, 21, 1) == "-", -1).otherwise(1)
    utc_minutes = (
        parse_field(12) * 60
        + parse_field(15)
        - offset_sign * (parse_field(22) * 60 + parse_field(24))
    )
    return F.date_add(
        paid_day(paid_at), F.floor(utc_minutes / _MINUTES_PER_DAY).cast("int")
    )


def parse_bill_date(cell: Column) -> Column:
    """Parse the date from a ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm`` cell; null if invalid."""
    return _parse_date_prefix(cell, _BILL_TIMESTAMP_PATTERN)


def parse_billing_period(path: Column) -> tuple[Column, Column]:
    """Parse the start and end dates from a bill's file name; both are null if either is invalid."""

    def extract_date(group: int) -> Column:
        parts = F.split(F.regexp_extract(path, BILL_PERIOD_PATTERN, group), r"\.")
        year = F.concat(F.lit("20"), F.get(parts, 2))
        return F.concat_ws("-", year, F.get(parts, 0), F.get(parts, 1)).try_cast("date")

    start, end = extract_date(1), extract_date(2)
    is_valid = path.rlike(BILL_PERIOD_PATTERN) & start.isNotNull() & end.isNotNull()
    return F.when(is_valid, start), F.when(is_valid, end)


def parse_report_period(sheet_name: Column, file_name: Column) -> tuple[Column, Column]:
    """Parse the start and end dates from the sheet name, else the file name; null where invalid."""
    name = F.when(sheet_name.rlike(REPORT_PERIOD_PATTERN), sheet_name).otherwise(
        file_name
    )
    start, end = (
        _parse_date_prefix(
            F.regexp_extract(name, REPORT_PERIOD_PATTERN, n), _DATE_PATTERN
        )
        for n in (1, 2)
    )
    return start, end


def format_period_label(start: Column, end: Column) -> Column:
    """Format a period as ``08/04/25-08/10/25``; null if either date is null."""

    def format_date(date: Column) -> Column:
        return F.regexp_replace(
            date.cast("string"), r"\d\d(\d\d)-(\d\d)-(\d\d)", "$2/$3/$1"
        )

    return F.concat(format_date(start), F.lit("-"), format_date(end))


def report_name(start: Column, end: Column, prefix: str = REPORT_PREFIX) -> Column:
    """Build a name like ``Period_Report_2026-01-05_to_2026-01-11``, or the prefix if undated."""
    date_range = F.concat(start.cast("string"), F.lit("_to_"), end.cast("string"))
    return F.concat_ws("_", F.lit(prefix), date_range)


def _parse_date_prefix(cell: Column, pattern: str) -> Column:
    return F.when(cell.rlike(pattern), F.substring(cell, 1, 10).try_cast("date"))
