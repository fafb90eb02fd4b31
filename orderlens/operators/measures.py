"""Derived measures of a cleaned order line: inferred discount, commission, profit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.schema import PROFIT_MARGIN


def discount_expr():
    """max(0, 1 - Sales / (QuantityOrdered * MSRP)), with a 64-bit product.

    A zero or NULL denominator yields 0 rather than an error.
    """
    list_value = (F.col("QuantityOrdered").cast("long") * F.col("MSRP").cast("long")).cast("double")
    return F.greatest(F.lit(0.0), F.lit(1.0) - F.try_divide(F.col("Sales"), list_value))


def derive_discount(df: DataFrame) -> DataFrame:
    """Add DISCOUNT unless the input already carries one."""
    if "DISCOUNT" in df.columns:
        return df
    return df.withColumn("DISCOUNT", discount_expr())


def default_commission(df: DataFrame, default: float = 0.0) -> DataFrame:
    """Add COMMISSION = ``default`` unless the input already carries one."""
    if "COMMISSION" in df.columns:
        return df
    return df.withColumn("COMMISSION", F.lit(float(default)))


def derive_profit(df: DataFrame, margin: float = PROFIT_MARGIN) -> DataFrame:
    """Profit = Sales * (1 - DISCOUNT) * margin, unrounded.

    Sales already reflects the discount; applying it again is how the measure is
    defined, not an accident.
    """
    return df.withColumn(
        "Profit", F.col("Sales") * (F.lit(1.0) - F.col("DISCOUNT")) * F.lit(float(margin)))
