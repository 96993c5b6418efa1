"""Extract metrics from archived statements by matching phrases in their labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekbook.functions import reusable
from weekbook.functions.cells import contains_all
from weekbook.functions.labels import normalize_label, parse_accounting_number
from weekbook.operators.archive import has_inventory_metrics, report_order

# Maps each metric to label patterns; a label matches if it contains every phrase in a pattern.
# Later patterns are legacy fallbacks, tried in order until one gives a non-null value. Revenue is
# matched exactly instead, because other labels contain it as a substring.
FINANCIAL_LABEL_PATTERNS = {
    "shipping_collected": [("shipping", "collected")],
    "gross_revenue": [("gross revenue",)],
    "taxes_collected": [("taxes",)],
    "cogs": [("cogs",)],
    "fulfilment_cost": [("3pl",)],
    "gross_profit": [("gross profit",)],
}
INVENTORY_LABEL_PATTERNS = {
    "starting_inventory": [("starting inventory",)],
    "cases_sold": [("cases sold", "this period"), ("cases sold",)],
    "boxes_sold": [("boxes sold", "this period"), ("boxes sold",)],
    "singles_sold": [("single bars sold", "this period"), ("bars sold",)],
    "case_bars": [("case bars sold",)],
    "box_bars": [("box bars sold",)],
    "single_bars": [("single bars sold",)],
    "bars_sold": [("total inventory sold",)],
    "ending_inventory": [("ending inventory",)],
    "pos_issued": [("total pos bars", "sales members"), ("total pos bars",)],
    "pos_singles_sold": [("single bars sold",), ("bars sold", "single")],
    "pos_outstanding": [("bars outstanding",), ("outstanding", "pos")],
    "warehouse_bars": [("bars left at 3pl",), ("bars left", "3pl")],
}

FINANCIAL_METRICS = ["revenue", *FINANCIAL_LABEL_PATTERNS]
INVENTORY_METRICS = list(INVENTORY_LABEL_PATTERNS)


def financial_metric_map(reports_df: DataFrame, sheet_rows_df: DataFrame) -> DataFrame:
    """Return the key-value pairs of each report's financial sheet, locating columns by header."""
    metric_map_df = deduplicate_labels(
        extract_metric_rows(reports_df, sheet_rows_df)
    ).where("for_money")
    value = F.col("money").alias("value")
    return metric_map_df.select("report_id", "metric_key", "first_row_id", value)


def extract_metric_rows(reports_df: DataFrame, sheet_rows_df: DataFrame) -> DataFrame:
    """Parse each row of a report's financial sheet into a lookup key and numeric values.

    Financial metrics (``money``) use the label and value columns identified by the headers.
    Inventory metrics (``stock``) use the first two columns of a statement sheet. Normally one
    output row is flagged both ``for_money`` and ``for_stock``; a sheet row produces a separate row
    for each only when the labels aren't in the first column.
    """

    def find_last_header_index(keyword: str, default: int) -> Column:
        matching_indices = F.transform(
            "financial_sheet.headings",
            lambda header, index: F.when(F.lower(header).contains(keyword), index),
        )
        return F.coalesce(F.array_max(matching_indices), F.lit(default))

    sheets_df = reports_df.select(
        "report_id",
        "financial_sheet.sheet_id",
        find_last_header_index("metric", 0).alias("label_place"),
        find_last_header_index("value", 1).alias("value_place"),
        has_inventory_metrics().alias("has_stock"),
    )
    cell_index = F.col("place")
    label_index = F.col("label_place")
    return (
        sheet_rows_df.join(sheets_df, "sheet_id")
        .withColumn(
            "place", F.explode(F.array_distinct(F.array(label_index, F.lit(0))))
        )
        .select(
            "report_id",
            "row_id",
            (cell_index == label_index).alias("for_money"),
            ((cell_index == 0) & F.col("has_stock")).alias("for_stock"),
            normalize_label(F.get("cells", cell_index)).alias("metric_key"),
            parse_accounting_number(F.get("cells", F.col("value_place"))).alias(
                "money"
            ),
            parse_accounting_number(F.get("cells", 1), percentages=False).alias(
                "stock"
            ),
        )
    )


def deduplicate_labels(metric_rows_df: DataFrame) -> DataFrame:
    """Deduplicate by report and metric key, keeping the first row ID and the last value.

    Unlabelled rows are grouped under a null key, which no lookup matches.
    """
    return metric_rows_df.groupBy(
        "report_id", "for_money", "for_stock", "metric_key"
    ).agg(
        F.min("row_id").alias("first_row_id"),
        *(
            F.max_by(value_col, "row_id").alias(value_col)
            for value_col in ("money", "stock")
        ),
    )


@reusable
def lookup_money() -> list[Column]:
    """Return aggregates over deduplicated labels for the seven financial metrics, signs unchanged."""
    return [
        _first_matching_value("money", F.col("metric_key") == "revenue").alias(
            "revenue"
        ),
        *(
            _lookup_metric("money", patterns).alias(name)
            for name, patterns in FINANCIAL_LABEL_PATTERNS.items()
        ),
    ]


@reusable
def lookup_stock() -> list[Column]:
    """Return aggregates over deduplicated labels for the inventory and sales-team metrics."""
    metrics = {
        name: _lookup_metric("stock", patterns)
        for name, patterns in INVENTORY_LABEL_PATTERNS.items()
    }
    # Legacy statements have only one row for singles, which also serves as their bar count.
    has_single_bars_row = F.bool_or(
        F.col("for_stock") & label_fits(INVENTORY_LABEL_PATTERNS["single_bars"][0])
    )
    metrics["single_bars"] = F.when(
        has_single_bars_row, metrics["single_bars"]
    ).otherwise(metrics["singles_sold"])
    return [expr.alias(name) for name, expr in metrics.items()]


def report_figures(reports_df: DataFrame, sheet_rows_df: DataFrame) -> DataFrame:
    """Return one row per report with all its metrics, in a single pass over ``sheet_rows_df``.

    ``reports_df`` is read twice, so callers should checkpoint it.
    """
    labels_df = deduplicate_labels(extract_metric_rows(reports_df, sheet_rows_df))
    metrics_df = labels_df.groupBy("report_id").agg(*lookup_money(), *lookup_stock())
    return reports_df.join(metrics_df, "report_id", "left").select(
        "report_id",
        "store_id",
        "period_start",
        "period_end",
        report_order().alias("report_order"),
        F.col("financial_sheet").isNotNull().alias("has_money"),
        has_inventory_metrics().alias("has_stock"),
        *FINANCIAL_METRICS,
        *INVENTORY_METRICS,
    )


@reusable
def label_fits(phrases: tuple[str, ...]) -> Column:
    """Return whether ``metric_key`` contains all the phrases."""
    return contains_all(F.col("metric_key"), *phrases)


def _lookup_metric(value_col: str, patterns: Sequence[tuple[str, ...]]) -> Column:
    return F.coalesce(
        *(_first_matching_value(value_col, label_fits(phrases)) for phrases in patterns)
    )


def _first_matching_value(value_col: str, condition: Column) -> Column:
    return F.min_by(
        value_col, F.when(F.col(f"for_{value_col}") & condition, F.col("first_row_id"))
    )
