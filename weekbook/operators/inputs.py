"""Period-level metadata: owner-entered inputs and date ranges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekbook.functions.amounts import or_zero, truncate_amount
from weekbook.functions.dates import parse_bill_date, parse_billing_period, report_name
from weekbook.rules import PERIOD_KEYS

INPUT_METRICS = [
    "starting_inventory",
    "payment_processing_fee",
    "pos_bars",
    "tot_pos_bars",
]


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return each period's latest entry. It fully replaces earlier ones, even where it is null."""
    value_columns = [name for name in entries.columns if name not in PERIOD_KEYS]
    return entries.groupBy(*PERIOD_KEYS).agg(
        *(F.max_by(name, "entry_id").alias(name) for name in value_columns)
    )


def has_required_inputs() -> Column:
    """Return whether a period has both inputs required for reporting."""
    return (
        F.col("starting_inventory").isNotNull()
        & F.col("payment_processing_fee").isNotNull()
    )


def coerce_period_inputs(entries: DataFrame) -> DataFrame:
    """Return each period's latest inputs, with counts truncated and null POS counts set to 0."""
    return get_latest_entries(entries).select(
        *PERIOD_KEYS,
        "entry_id",
        truncate_amount("starting_inventory").alias("starting_inventory"),
        "payment_processing_fee",
        or_zero(truncate_amount("pos_bars")).alias("pos_bars"),
        or_zero(truncate_amount("tot_pos_bars")).alias("tot_pos_bars"),
        has_required_inputs().alias("complete"),
    )


def derive_period_date_range(charges: DataFrame, date_cells: Column) -> DataFrame:
    """Return each period's min and max valid date in ``date_cells``, an array on each charge."""
    parsed_date = parse_bill_date(F.col("cell"))
    return (
        charges.select(*PERIOD_KEYS, F.explode_outer(date_cells).alias("cell"))
        .groupBy(*PERIOD_KEYS)
        .agg(
            F.min(parsed_date).alias("first_day"), F.max(parsed_date).alias("last_day")
        )
    )


def resolve_period_dates(billing_files: DataFrame, date_ranges: DataFrame) -> DataFrame:
    """Resolve period dates and report names from ``billing_file``, falling back to charge dates."""
    filename_start, filename_end = parse_billing_period(F.col("billing_file"))
    filename_dates = billing_files.select(
        *PERIOD_KEYS,
        filename_start.alias("named_start"),
        filename_end.alias("named_end"),
    )
    start = F.coalesce("named_start", "first_day")
    end = F.coalesce("named_end", "last_day")
    date_source = (
        F.when(F.col("named_start").isNotNull(), "name")
        .when(F.col("first_day").isNotNull(), "cells")
        .otherwise("none")
    )
    return filename_dates.join(date_ranges, PERIOD_KEYS, "full").select(
        *PERIOD_KEYS,
        start.alias("period_start"),
        end.alias("period_end"),
        date_source.alias("origin"),
        report_name(start, end).alias("report_name"),
    )


def billing_periods(charges: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the dates and report name of every loaded period that has a bill or an entry."""
    date_ranges = derive_period_date_range(
        charges, F.array("order_date", "actual_shipment_date")
    )
    return resolve_period_dates(get_latest_entries(entries), date_ranges)
