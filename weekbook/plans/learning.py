"""Jobs for model training, forecasting and classification."""

import uuid
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbook.functions.amounts import cast_decimals_to_double
from weekbook.models import (
    demand,
    labels,
    price_bands,
    sendouts,
    shipping,
    typed_statements,
)
from weekbook.operators.archive import select_report_sheets
from weekbook.operators.metrics import financial_metric_map, report_figures
from weekbook.operators.sales import weekly_bars_ordered
from weekbook.plans.orders import build_tracked_orders
from weekbook.rules import CURRENT_RULES, PERIOD_KEYS, Rules
from weekbook.session import checkpoint, resolve_output_dir
from weekbook.sinks.tables import save_table
from weekbook.sources.tables import InputTables


def price_band_clusters(
    spark: SparkSession, data_dir: str, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Cluster each store's sale prices into bar, box and case price bands."""
    return cast_decimals_to_double(
        price_bands.cluster_prices(InputTables(spark, data_dir).lines, rules)
    )


def shipment_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each store's base shipping charge and per-pack rate from its bills."""
    return shipping.fit_shipping_rates(InputTables(spark, data_dir).charges)


def estimate_unbilled_shipping(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate shipping costs for open orders and for a holdout set of billed orders.

    Writes the model to the ``shipping_cost_model`` table and scores with the saved model.
    """
    orders_df = checkpoint(
        shipping.assign_splits(build_tracked_orders(InputTables(spark, data_dir)))
    )
    is_train = F.col("role") == "train"
    model_df = save_table(
        shipping.fit_order_costs(orders_df.where(is_train)),
        f"{resolve_output_dir(spark, output_dir)}/shipping_cost_model",
    )
    estimates_df = shipping.estimate_order_costs(orders_df.where(~is_train), model_df)
    return cast_decimals_to_double(estimates_df.drop("quantity"))


def sendout_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Predict which samples are sales-team stock, including those the keyword rules miss.

    Saves the model to a new timestamped directory under ``sendout_models`` and scores with the
    reloaded model.
    """
    tables = InputTables(spark, data_dir)
    samples_df = checkpoint(
        sendouts.build_labelled_samples(tables.charges, tables.verdicts, rules)
    )
    model_version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    model_path = (
        f"{resolve_output_dir(spark, output_dir)}/sendout_models/{model_version}"
    )
    sendouts.train_classifier(samples_df.where(F.col("role") == "train")).save(
        model_path
    )
    return sendouts.score_samples(samples_df, PipelineModel.load(model_path)).select(
        "charge_id",
        "store_id",
        "period_no",
        "role",
        "verdict",
        "keyword_flag",
        "score",
        "predicted",
    )


def smoothed_sales_trend(
    spark: SparkSession, data_dir: str, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Smooth each store's weekly sales into level and trend, and forecast one week ahead."""
    weekly_sales_df = weekly_bars_ordered(InputTables(spark, data_dir).lines, rules)
    return cast_decimals_to_double(demand.smooth_sales(weekly_sales_df))


def forecast_weekly_demand(
    spark: SparkSession, data_dir: str, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Forecast each store's bar demand four weeks ahead, backtested on the latest four weeks."""
    weekly_sales_df = weekly_bars_ordered(InputTables(spark, data_dir).lines, rules)
    return cast_decimals_to_double(demand.forecast_latest_weeks(weekly_sales_df))


def match_reworded_labels(
    spark: SparkSession, data_dir: str, all_rewordings: bool = False
) -> DataFrame:
    """Match each statement label missed by the keyword rules to its most likely metric.

    ``all_rewordings`` also includes the reworded labels that the keyword rules do match.
    """
    report_archive = InputTables(spark, data_dir).archive
    reports_df = checkpoint(select_report_sheets(report_archive))
    metric_map_df = financial_metric_map(reports_df, report_archive.rows)
    matches_df = cast_decimals_to_double(
        labels.match_labels(
            metric_map_df, report_figures(reports_df, report_archive.rows)
        )
    )
    return matches_df if all_rewordings else matches_df.where("missed_by_keywords")


def classify_typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the metric for each manually entered statement line, training on reviewed labels."""
    output_columns = (
        "line_label",
        "value",
        "role",
        "verdict",
        "predicted",
        "confidence",
    )
    return cast_decimals_to_double(
        _load_classified_lines(spark, data_dir).select(
            "typed_line_id", *PERIOD_KEYS, *output_columns
        )
    )


def typed_statement_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot manually entered statements to standard metrics per period and check they reconcile."""
    return cast_decimals_to_double(
        typed_statements.pivot_statement_metrics(
            _load_classified_lines(spark, data_dir)
        )
    )


def _load_classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = InputTables(spark, data_dir)
    labelled_df = typed_statements.build_labelled_lines(
        tables.typed_statements, tables.label_reviews
    )
    lines_df = checkpoint(labelled_df)
    model = typed_statements.train_classifier(lines_df.where(F.col("role") == "train"))
    return typed_statements.classify_lines(lines_df, model)
