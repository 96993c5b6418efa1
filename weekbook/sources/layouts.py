"""Input table schemas and the parsers that convert their string columns to typed values."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekbook.functions import reusable
from weekbook.functions.cells import fine_number, flag, number, text
from weekbook.functions.charges import FEES, SHIPMENT_FEES


@dataclass(frozen=True)
class TableSchema:
    """Schema and parsing rules for one input table.

    Attributes:
        name: Table name. The data is stored as ``<name>.parquet``, a file or a directory.
        fixed: Columns that need no parsing, mapped to their data types.
        cells: Raw string columns, mapped to their parser functions.
        optional: Columns in ``cells`` that may be missing, in which case they are read as null.
    """

    name: str
    fixed: Mapping[str, str]
    cells: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    optional: frozenset[str] = frozenset()

    @property
    def schema(self) -> str:
        """The storage schema as a DDL string."""
        types = {**self.fixed, **dict.fromkeys(self.cells, "string")}
        return ", ".join(f"{name} {data_type}" for name, data_type in types.items())

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def typed(self, raw: DataFrame) -> DataFrame:
        """Parse the raw string columns. Raises ``ValueError`` if a required column is missing."""
        missing = {*self.fixed, *self.cells} - set(raw.columns)
        if missing - self.optional:
            names = ", ".join(sorted(missing - self.optional))
            raise ValueError(f"{self.name} lacks required columns: {names}")
        parsed_cols = (
            _parse_cell(name, parser, name in missing)
            for name, parser in self.cells.items()
        )
        return raw.select(*self.fixed, *parsed_cols)


@reusable
def _parse_cell(name: str, read: Callable[[Column], Column], absent: bool) -> Column:
    return read(F.lit(None).cast("string") if absent else F.col(name)).alias(name)


_PERIOD_KEY_TYPES = {"store_id": "bigint", "period_no": "int"}

ORDER_LINES = TableSchema(
    "order_lines",
    {"line_id": "bigint", **_PERIOD_KEY_TYPES},
    {
        "order_name": text,
        "email": text,
        "paid_at": text,
        "order_source": text,
        "lineitem_quantity": number,
        "lineitem_price": number,
        "subtotal": number,
        "discount_amount": number,
        "shipping": number,
        "taxes": number,
        "total": number,
        "notes": text,
    },
    optional=frozenset({"notes"}),
)

# charge_type is left unparsed so that filters on it are pushed down to the Parquet reader.
WAREHOUSE_CHARGES = TableSchema(
    "warehouse_charges",
    {"charge_id": "bigint", **_PERIOD_KEY_TYPES, "charge_type": "string"},
    {
        "store_order_number": text,
        "order_code": text,
        "order_date": text,
        "actual_shipment_date": text,
        "description": text,
        "total_quantity": number,
        "total_price": number,
        "custom_discount": number,
        "total_tax": number,
        **dict.fromkeys(FEES, number),
    },
    optional=frozenset({"order_date", "description", *FEES} - {*SHIPMENT_FEES}),
)

CORRECTED_CHARGES = replace(
    WAREHOUSE_CHARGES,
    name="corrected_charges",
    fixed={**WAREHOUSE_CHARGES.fixed, "revision": "int"},
)

SAMPLE_REVIEWS = TableSchema(
    "sample_reviews", {"charge_id": "bigint", "is_sendout": "boolean"}
)

PERIOD_INPUTS = TableSchema(
    "period_inputs",
    {"entry_id": "bigint", **_PERIOD_KEY_TYPES, "billing_file": "string"},
    {
        "starting_inventory": number,
        "payment_processing_fee": number,
        "pos_bars": number,
        "tot_pos_bars": number,
    },
)

# Column parsers for a ledger saved as CSV or as a report sheet, in the legacy or current schema.
LEDGER_CELL_PARSERS = {
    "order_id": text,
    "order_date": text,
    "email": text,
    "box_or_bar": text,
    "box_or_bar_or_case": text,
    "source": text,
    "line_item_quantity": number,
    "total_bars_sold": number,
    "line_item_price": fine_number,
    "subtotal": number,
    "discount": number,
    "shipping": number,
    "tax": number,
    "total": number,
    "bar_cogs": fine_number,
    "total_shipping_cost": number,
    "exclude_from_bars_sold": flag,
}

SAVED_LEDGER = TableSchema(
    "saved_ledger",
    {"saved_line_id": "bigint", **_PERIOD_KEY_TYPES},
    {
        "order_source" if name == "source" else name: parser
        for name, parser in LEDGER_CELL_PARSERS.items()
    },
    optional=frozenset({"box_or_bar", "box_or_bar_or_case", "exclude_from_bars_sold"}),
)

SAVED_SUMMARIES = TableSchema(
    "saved_summaries",
    {"summary_id": "bigint", **_PERIOD_KEY_TYPES},
    {
        "revenue": number,
        "shipping_collected": number,
        "taxes_collected": number,
        "cogs_total": fine_number,
        "shipping_costs_total": number,
        "starting_inventory": number,
        "cases_sold": number,
        "boxes_sold": number,
        "singles_sold": number,
        "bars_sold": number,
        "ending_inventory": number,
    },
    optional=frozenset({"cogs_total", "shipping_costs_total", "cases_sold"}),
)

INBOX_FILES = TableSchema(
    "inbox_files",
    {
        "file_id": "bigint",
        **_PERIOD_KEY_TYPES,
        "folder": "string",
        "file_name": "string",
        "file_bytes": "binary",
    },
)

REPORT_FILES = TableSchema(
    "report_files", {"report_id": "bigint", "store_id": "bigint", "file_name": "string"}
)

REPORT_SHEETS = TableSchema(
    "report_sheets",
    {
        "sheet_id": "bigint",
        "report_id": "bigint",
        "sheet_name": "string",
        "headings": "array<string>",
    },
)

REPORT_ROWS = TableSchema(
    "report_rows", {"row_id": "bigint", "sheet_id": "bigint", "cells": "array<string>"}
)

TYPED_STATEMENTS = TableSchema(
    "typed_statements",
    {"typed_line_id": "bigint", **_PERIOD_KEY_TYPES},
    {"line_label": text, "line_value": text},
)

LABEL_REVIEWS = TableSchema(
    "label_reviews", {"typed_line_id": "bigint"}, {"figure": text}
)

TABLE_SCHEMAS = (
    ORDER_LINES,
    WAREHOUSE_CHARGES,
    CORRECTED_CHARGES,
    SAMPLE_REVIEWS,
    PERIOD_INPUTS,
    SAVED_LEDGER,
    SAVED_SUMMARIES,
    INBOX_FILES,
    REPORT_FILES,
    REPORT_SHEETS,
    REPORT_ROWS,
    TYPED_STATEMENTS,
    LABEL_REVIEWS,
)
