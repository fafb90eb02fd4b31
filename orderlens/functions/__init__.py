"""Column expressions shared by the operators: dates, money sums and display labels."""

from orderlens.functions.dates import calendar_parts, parse_order_date
from orderlens.functions.labels import (
    currency_label,
    grouped_count,
    millions_label,
    percent_label,
    percent_text,
    short_label,
)
from orderlens.functions.money import money_sum, money_total, round_half_up

__all__ = [
    "calendar_parts", "parse_order_date", "currency_label", "grouped_count",
    "millions_label", "percent_label", "percent_text", "short_label", "money_sum",
    "money_total", "round_half_up",
]
