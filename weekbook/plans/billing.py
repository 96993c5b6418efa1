"""Jobs that audit the warehouse's bills."""

from pyspark.sql import DataFrame, SparkSession

from weekbook.functions.amounts import cast_decimals_to_double
from weekbook.operators import billing
from weekbook.operators.summary import build_activity_rows, build_order_activity
from weekbook.rules import CURRENT_RULES, Rules
from weekbook.sources.tables import InputTables


def overhead_by_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each period's non-shipment charges by charge type and fee."""
    return cast_decimals_to_double(
        billing.overhead_by_fee(InputTables(spark, data_dir).charges)
    )


def charge_coverage(
    spark: SparkSession, data_dir: str, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Report how much of each bill the summary includes, drops or duplicates."""
    return cast_decimals_to_double(
        billing.charge_coverage(_load_order_activity(spark, data_dir, rules))
    )


def fanout_overstatement(
    spark: SparkSession, data_dir: str, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Measure how much multi-line orders and split shipments inflate each period's metrics."""
    return cast_decimals_to_double(
        billing.fanout_overstatement(_load_order_activity(spark, data_dir, rules))
    )


def giveaway_costs(
    spark: SparkSession, data_dir: str, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Compare each period's cost of free samples and sales-team send-outs with its revenue."""
    return cast_decimals_to_double(
        billing.giveaway_costs(_load_order_activity(spark, data_dir, rules), rules)
    )


def duplicate_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parcels that the warehouse billed more than once, with the amount to reclaim."""
    return cast_decimals_to_double(
        billing.find_duplicate_charges(InputTables(spark, data_dir).charges)
    )


def bill_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the charge-level changes in each bill that the warehouse reissued."""
    tables = InputTables(spark, data_dir)
    return cast_decimals_to_double(
        billing.revision_changes(tables.charges, tables.corrections)
    )


def orphan_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify why each shipment dropped from the ledger matches no order in its week's export."""
    tables = InputTables(spark, data_dir)
    return cast_decimals_to_double(
        billing.orphan_shipments(tables.lines, tables.charges)
    )


def shipment_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments billed far above the store's typical cost for the same number of packs."""
    return cast_decimals_to_double(
        billing.shipment_cost_outliers(InputTables(spark, data_dir).charges)
    )


def approx_shipment_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate shipment cost quantiles, per store and overall."""
    return billing.shipment_cost_quantiles(InputTables(spark, data_dir).charges)


def _load_order_activity(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    tables = InputTables(spark, data_dir)
    return build_order_activity(
        build_activity_rows(tables.lines, tables.charges, rules), rules
    )
