"""Exact money arithmetic.

Summing doubles depends on row order and lands on half cents differently from one
engine to another. A money sum therefore rounds each value half up to eight
places, adds the values as decimals, and rounds the total half up to cents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_DECIMAL = "decimal(28,8)"


def exact(c: Column | str) -> Column:
    """A double as a decimal of eight places, rounded half up."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY_DECIMAL)


def money_total(c: Column | str, places: int = 2) -> Column:
    """Aggregate: exact sum of the values rounded to ``places``, as a double (NULL if none)."""
    return F.round(F.sum(exact(c)), places).cast("double")


def money_sum(c: Column | str) -> Column:
    """Aggregate: the money sum of a column, to the cent."""
    return money_total(c, 2)


def round_half_up(c: Column | str, places: int) -> Column:
    """Round a double half up at ``places`` decimals (Spark's ``round``, not banker's)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, places)
