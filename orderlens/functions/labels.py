"""Display strings of the dashboard: KPI cards, chart labels and table cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _one_decimal(c: Column) -> Column:
    # DecimalFormat rounds the exact binary value, as printf("%.1f") does.
    return F.call_function("format_number", c, F.lit("0.0"))


def millions_label(c: Column | str) -> Column:
    """``12.4M`` from 12,400,000; ``N/A`` when the value is NULL or zero."""
    c = _col(c)
    return F.when(c.isNull() | (c == 0), F.lit("N/A")).otherwise(
        F.concat(_one_decimal(c / F.lit(1_000_000.0)), F.lit("M")))


def percent_label(c: Column | str) -> Column:
    """``12.9%`` from 0.129; ``N/A`` when the value is NULL or zero."""
    c = _col(c)
    return F.when(c.isNull() | (c == 0), F.lit("N/A")).otherwise(
        F.concat(_one_decimal(c * F.lit(100.0)), F.lit("%")))


def grouped_count(c: Column | str) -> Column:
    """An integer with comma thousands separators: ``3,644,513``."""
    return F.format_number(_col(c), 0)


def short_label(c: Column | str, width: int = 20) -> Column:
    """The text itself up to ``width`` code points, else its first ``width`` plus ``...``."""
    c = _col(c)
    return F.when(F.char_length(c) > width,
                  F.concat(F.substring(c, 1, width), F.lit("..."))).otherwise(c)


def percent_text(c: Column | str) -> Column:
    """A fraction times 100, rounded half up, with exactly two decimals: ``6.67``."""
    return (_col(c) * F.lit(100.0)).cast("decimal(20,2)").cast("string")


def currency_label(c: Column | str) -> Column:
    """Dollar text with separators and cents, rounded half up first: ``$5,000.13``."""
    return F.concat(F.lit("$"), F.format_number(F.round(_col(c), 2), 2))
