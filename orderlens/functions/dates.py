"""Order-date parsing and calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.schema import DATE_PATTERN

# Whole-text shape of a month-first date with an hour:minute time. The pattern
# parser alone would accept a three-digit month such as "012/4/2003 0:00".
DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"


def parse_order_date(text: Column | str, pattern: str = DATE_PATTERN) -> Column:
    """Date of a month-first ``M/d/yyyy H:mm`` text, time dropped; NULL for anything else.

    Never fails: wrong shapes, impossible calendar dates (30 February), hours past 23
    and NULL all give NULL.
    """
    c = F.col(text) if isinstance(text, str) else text
    parsed = F.try_to_timestamp(c, F.lit(pattern)).cast("date")
    if pattern == DATE_PATTERN:
        return F.when(c.rlike(DATE_SHAPE), parsed)
    return parsed


def calendar_parts(date: Column | str) -> tuple[Column, Column]:
    """Calendar year and month (1 to 12) of a date, as ints."""
    c = F.col(date) if isinstance(date, str) else date
    return F.year(c).cast("int"), F.month(c).cast("int")
