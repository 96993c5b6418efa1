"""Classification and cost expressions for warehouse bill rows, using the typed charge columns."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from weekbook.functions.amounts import or_zero
from weekbook.functions.cells import contains_any
from weekbook.rules import CURRENT_RULES, Rules

SHIPMENT_TYPE = "Shipment Order"

# The fee columns that make up a shipment's cost, and all fee columns on a bill.
SHIPMENT_FEES = ("handling_fee", "total_shipping_cost", "packaging")
FEES = (
    *SHIPMENT_FEES,
    "ltl_freight",
    "label_fee",
    "receiving_fee",
    "returns_fee",
    "storage_fee",
)


def is_shipment() -> Column:
    """Match outbound shipments. The charge type must match exactly."""
    return F.col("charge_type") == SHIPMENT_TYPE


def is_order_shipment() -> Column:
    """Match shipments that have a store order number."""
    return is_shipment() & F.col("store_order_number").isNotNull()


def is_sample() -> Column:
    """Match shipments that have no store order number."""
    return is_shipment() & F.col("store_order_number").isNull()


def is_overhead() -> Column:
    """Match non-shipment charges, including null types but excluding miscased shipment types."""
    return ~F.lower("charge_type").eqNullSafe(SHIPMENT_TYPE.lower())


def classify_charge() -> Column:
    """Classify a charge as ``order_shipment``, ``sample``, ``overhead`` or else ``miscased``."""
    return (
        F.when(is_order_shipment(), "order_shipment")
        .when(is_shipment(), "sample")
        .when(is_overhead(), "overhead")
        .otherwise("miscased")
    )


def is_sendout(rules: Rules = CURRENT_RULES) -> Column:
    """Match samples whose description marks them as stock for the sales team. Never null."""
    has_keyword = contains_any(F.lower("description"), *rules.sendout_keywords)
    return F.coalesce(is_sample() & has_keyword, F.lit(False))


def shipment_cost(rules: Rules = CURRENT_RULES) -> Column:
    """Sum the non-null shipment fees, falling back to ``rules.missing_cost`` if all are null."""
    has_fee = F.coalesce(*SHIPMENT_FEES).isNotNull()
    return F.when(has_fee, _sum_fees(SHIPMENT_FEES)).otherwise(rules.missing_cost)


def billed_amount() -> Column:
    """Sum all of the row's fees, treating nulls as 0."""
    return _sum_fees(FEES)


def _sum_fees(fee_cols: Sequence[str]) -> Column:
    return reduce(add, map(or_zero, fee_cols)).cast("decimal(18,4)")
