"""Exact decimal arithmetic on money and quantities.

Amounts stay decimal until a job returns its result, so totals do not depend on partitioning
or row order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from weekbook.rules import MONEY_TOLERANCE

# Spark increases decimal precision with every sum and reduces the scale once precision exceeds 38.
# Totals are cast back to these types to leave headroom for downstream arithmetic.
TOTAL = "decimal(24,4)"
HIGH_PRECISION_TOTAL_TYPE = "decimal(32,12)"
PRODUCT_TOTAL_TYPE = "decimal(36,8)"


def or_zero(amount: Column | str) -> Column:
    """Return the amount, or 0 if it is null."""
    return F.coalesce(amount, F.lit(0))


def total(amount: Column | str, data_type: str = TOTAL) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return or_zero(F.sum(amount)).cast(data_type)


def totals(*col_names: str, data_type: str = TOTAL) -> list[Column]:
    """Return the :func:`total` of each column, aliased to its original name."""
    return [total(name, data_type).alias(name) for name in col_names]


def truncate_amount(amount: Column | str) -> Column:
    """Truncate the amount toward zero."""
    return _to_column(amount).cast("bigint")


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles, returning null when the divisor is 0."""
    return F.try_divide(
        _to_column(dividend).cast("double"), _to_column(divisor).cast("double")
    )


def signed_deduction(amount: Column | str) -> Column:
    """Make the amount negative regardless of its input sign, as statements show deductions."""
    return -F.abs(amount)


def within_tolerance(difference: Column | str) -> Column:
    """Check whether a monetary difference is at most one cent. Returns false for null."""
    return F.coalesce(F.abs(difference) <= MONEY_TOLERANCE, F.lit(False))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, the type used in job results."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})


def _to_column(amount: Column | str) -> Column:
    return F.col(amount) if isinstance(amount, str) else amount
