"""The cleaning chain: raw order lines to cleaned, enriched order lines.

Order of steps: type and rename (with date parsing), fill numbers, fill text,
validate, deduplicate on the line key, then derive discount, commission and
profit. Building the plan runs no Spark job; it holds exactly one shuffle, the
deduplication exchange by order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.cleaning import (
    cast_and_rename,
    dedup_order_lines,
    fill_numeric,
    fill_string,
    filter_valid,
    is_valid,
)
from orderlens.operators.measures import default_commission, derive_discount, derive_profit
from orderlens.schema import (
    BY_CLEAN_NAME,
    CLEAN_COLUMNS,
    CLEAN_ORDER,
    DATE_PATTERN,
    DOUBLE,
    LINE_KEY,
    NUMERIC_FILL_COLUMNS,
    PROFIT_MARGIN,
    STRING_FILL_COLUMNS,
)


def typed_order_lines(raw: DataFrame, pattern: str = DATE_PATTERN, keep=()) -> DataFrame:
    """Typed, renamed and filled order lines; neither deduplicated nor validated."""
    return (raw.transform(cast_and_rename, pattern, keep)
            .transform(fill_numeric).transform(fill_string))


def valid_order_lines(typed: DataFrame, dealt: bool = False, columns: Iterable[str] = CLEAN_ORDER) -> DataFrame:
    """The survivors of deduplication that are valid.

    Deduplication prefers valid rows, so validating first leaves the same ones and spares the
    invalid rows the shuffle. ``dealt`` and ``columns`` are those of ``dedup_order_lines``.
    """
    return dedup_order_lines(filter_valid(typed), dealt, columns)


def enrich(valid_lines: DataFrame, margin: float = PROFIT_MARGIN) -> DataFrame:
    """Derive DISCOUNT, COMMISSION and Profit on validated lines, in cleaned layout."""
    base = valid_lines.drop(*[c for c in ("DISCOUNT", "COMMISSION", "Profit")
                              if c in valid_lines.columns])
    out = base.transform(derive_discount).transform(default_commission).transform(
        derive_profit, margin)
    extra = [c for c in out.columns if c not in CLEAN_COLUMNS]
    return out.select(*CLEAN_COLUMNS, *extra)


def clean_order_lines(raw: DataFrame, margin: float = PROFIT_MARGIN,
                      pattern: str = DATE_PATTERN, dealt: bool = False) -> DataFrame:
    """The full cleaning chain over raw order lines; one row per valid line key.

    With ``dealt``, the column ``__order`` follows, by which the lines are dealt to partitions.
    """
    return enrich(valid_order_lines(typed_order_lines(raw, pattern), dealt), margin)


def clean_columns(raw: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Some ``columns`` of the cleaned lines, for a caller that reads no others; their rows and values are the same."""
    return enrich(valid_order_lines(typed_order_lines(raw), columns=columns)).select(*columns)


def cleaned_copies(raw: DataFrame) -> DataFrame:
    """Every valid row as a cleaned line, before deduplication; no shuffle."""
    return enrich(filter_valid(typed_order_lines(raw)))


def cleaning_audit(raw: DataFrame, pattern: str = DATE_PATTERN) -> DataFrame:
    """input_rows, duplicate_rows, invalid_rows, clean_rows of one cleaning run.

    Counted with one aggregation by line key instead of running the chain: the
    survivor of a key is valid exactly when some row of the key is valid, because
    deduplication prefers valid rows. Partial aggregation before the shuffle keeps
    a key with very many copies cheap.
    """
    typed = typed_order_lines(raw, pattern)
    per_key = typed.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("n"),
                                           F.max(is_valid()).alias("any_valid"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("input_rows"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("duplicate_rows"),
        F.count_if(~F.col("any_valid")).cast("long").alias("invalid_rows"),
        F.count_if(F.col("any_valid")).cast("long").alias("clean_rows"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating the same results over a view
# ``order_lines_raw``; tests compare the Spark plans with it.

_DATE_SQL = ("CASE WHEN regexp_full_match({c}, "
             "'[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}') "
             "THEN CAST(try_strptime({c}, '%m/%d/%Y %H:%M') AS DATE) END")


def duck_parse_date(column: str) -> str:
    """SQL expression parsing a month-first date text as ``parse_order_date`` does."""
    return _DATE_SQL.format(c=column)


def duck_typed_select(source: str, fill: bool = True, fill_text: bool = True,
                      keep=()) -> str:
    """SQL selecting the cleaned layout from raw columns, optionally filled."""
    cols = []
    for name in CLEAN_ORDER:
        spec = BY_CLEAN_NAME[name]
        raw = spec.raw_name
        if name == "OrderDate":
            e = duck_parse_date(raw)
        elif fill and name in NUMERIC_FILL_COLUMNS and spec.dtype == DOUBLE:
            e = f"CASE WHEN {raw} IS NULL OR isnan({raw}) THEN 0.0 ELSE {raw} END"
        elif fill and name in NUMERIC_FILL_COLUMNS:
            e = f"COALESCE({raw}, 0)"
        elif fill and fill_text and name in STRING_FILL_COLUMNS:
            e = f"COALESCE({raw}, 'N/A')"
        else:
            e = raw
        cols.append(f"{e} AS {name}")
    cols += list(keep)
    return "SELECT " + ",\n  ".join(cols) + f"\nFROM {source}"


VALID_SQL = "(OrderDate IS NOT NULL AND Sales >= 0 AND QuantityOrdered > 0 AND MSRP > 0)"
REASON_SQL = ("CASE WHEN OrderDate IS NULL THEN 'date' WHEN Sales < 0 THEN 'sales' "
              "WHEN QuantityOrdered <= 0 THEN 'quantity' WHEN MSRP <= 0 THEN 'msrp' END")
_SURVIVOR_ORDER_SQL = ", ".join(
    ["is_valid DESC", "Sales DESC"]
    + [f"{c} ASC NULLS LAST" for c in CLEAN_ORDER if c not in LINE_KEY and c != "Sales"])
CLEAN_LIST = ", ".join(CLEAN_ORDER)
DISCOUNT_SQL = ("greatest(CAST(0.0 AS DOUBLE), 1 - Sales / "
                "NULLIF(CAST(QuantityOrdered AS BIGINT) * CAST(MSRP AS BIGINT), 0))")


def duck_enrich(source: str, extra: str = "") -> str:
    """SQL adding DISCOUNT, COMMISSION and Profit (margin 0.30) to validated lines."""
    tail = f", {extra}" if extra else ""
    return f"""
SELECT {CLEAN_LIST}, DISCOUNT, CAST(0.0 AS DOUBLE) AS COMMISSION,
       Sales * (1 - DISCOUNT) * CAST(0.30 AS DOUBLE) AS Profit{tail}
FROM (SELECT *, {DISCOUNT_SQL} AS DISCOUNT FROM {source}) d
"""


CAST_AND_RENAME_SQL = duck_typed_select("order_lines_raw", fill=False)
FILL_NUMERIC_SQL = duck_typed_select("order_lines_raw", fill_text=False)
TYPED_ORDER_LINES_SQL = duck_typed_select("order_lines_raw")

RANKED_ORDER_LINES_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY OrderNumber, OrderLineNumber, ProductCode
                             ORDER BY {_SURVIVOR_ORDER_SQL}) AS survivor_rank
FROM (SELECT *, {VALID_SQL} AS is_valid FROM ({TYPED_ORDER_LINES_SQL}) t) f
"""

DEDUP_ORDER_LINES_SQL = f"""
SELECT {CLEAN_LIST} FROM ({RANKED_ORDER_LINES_SQL}) r WHERE survivor_rank = 1
"""

DUPLICATE_ORDER_LINES_SQL = f"""
SELECT {CLEAN_LIST} FROM ({RANKED_ORDER_LINES_SQL}) r WHERE survivor_rank > 1
"""

INVALID_ORDER_LINES_SQL = f"""
SELECT {CLEAN_LIST}, {REASON_SQL} AS reason
FROM ({RANKED_ORDER_LINES_SQL}) r WHERE survivor_rank = 1 AND NOT is_valid
"""

FILTER_VALID_SQL = f"SELECT * FROM ({TYPED_ORDER_LINES_SQL}) t WHERE {VALID_SQL}"

VALID_DEDUPLICATED_SQL = f"""
SELECT {CLEAN_LIST} FROM ({RANKED_ORDER_LINES_SQL}) r WHERE survivor_rank = 1 AND is_valid
"""

DERIVE_DISCOUNT_SQL = f"""
SELECT *, {DISCOUNT_SQL} AS DISCOUNT FROM ({VALID_DEDUPLICATED_SQL}) v
"""

DEFAULT_COMMISSION_SQL = f"""
SELECT *, CAST(0.0 AS DOUBLE) AS COMMISSION FROM ({VALID_DEDUPLICATED_SQL}) v
"""

DERIVE_PROFIT_SQL = f"""
SELECT *, Sales * (1 - DISCOUNT) * CAST(0.30 AS DOUBLE) AS Profit FROM ({DERIVE_DISCOUNT_SQL}) d
"""

CLEAN_ORDER_LINES_SQL = duck_enrich(f"({VALID_DEDUPLICATED_SQL}) v")

CLEANING_AUDIT_SQL = f"""
WITH r AS ({RANKED_ORDER_LINES_SQL})
SELECT CAST(count(*) AS BIGINT) AS input_rows,
       CAST(count(*) FILTER (WHERE survivor_rank > 1) AS BIGINT) AS duplicate_rows,
       CAST(count(*) FILTER (WHERE survivor_rank = 1 AND NOT is_valid) AS BIGINT) AS invalid_rows,
       CAST(count(*) FILTER (WHERE survivor_rank = 1 AND is_valid) AS BIGINT) AS clean_rows
FROM r
"""

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS null_count, "
    f"CAST(count(*) AS BIGINT) AS row_count FROM order_lines_raw"
    for c in [spec.raw_name for spec in BY_CLEAN_NAME.values()])

PARSE_ORDER_DATE_SQL = f"""
SELECT ORDERDATE, {duck_parse_date('ORDERDATE')} AS OrderDate
FROM (SELECT DISTINCT ORDERDATE FROM order_lines_raw) d
"""

CALENDAR_PARTS_SQL = f"""
SELECT OrderDate, CAST(year(OrderDate) AS INTEGER) AS SalesYear,
       CAST(month(OrderDate) AS INTEGER) AS SalesMonth
FROM (SELECT DISTINCT OrderDate FROM ({CLEAN_ORDER_LINES_SQL}) c) d
"""
