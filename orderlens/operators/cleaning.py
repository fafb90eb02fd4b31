"""Cleaning steps of raw order lines: profile, type, fill, deduplicate, validate.

Every step is a plain DataFrame-to-DataFrame function so that callers can chain
them with ``DataFrame.transform`` and Catalyst can fuse the projections into one
stage. Only ``drop_all_null_columns`` runs an action, and it brings back one row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import parse_order_date
from orderlens.schema import (
    BY_CLEAN_NAME,
    CLEAN_ORDER,
    DATE_PATTERN,
    DERIVED_COLUMNS,
    DOUBLE,
    LINE_KEY,
    NA,
    NUMERIC_FILL_COLUMNS,
    RAW_NAMES,
    REQUIRED_RAW,
    STRING_FILL_COLUMNS,
)


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: column_name, null_count, row_count, from a single scan.

    NaN is a value, not NULL; so are empty strings and tokens such as ``NA``.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(_q(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', __n{i}" for i, c in enumerate(
        [c.replace("'", "\\'") for c in df.columns]))
    return wide.selectExpr(f"stack({len(df.columns)}, {pairs}) AS (column_name, null_count)",
                           "__rows AS row_count")


def drop_all_null_columns(df: DataFrame) -> DataFrame:
    """Drop the columns that are NULL on every row; an empty table keeps all columns."""
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(_q(c)).alias(f"__v{i}") for i, c in enumerate(df.columns)]).first()
    if counts is None or counts["__rows"] == 0:
        return df
    empty = [c for i, c in enumerate(df.columns) if counts[f"__v{i}"] == 0]
    return df.drop(*empty)


def cast_and_rename(raw: DataFrame, pattern: str = DATE_PATTERN, keep=()) -> DataFrame:
    """Select, type and rename the 25 raw columns into the cleaned layout.

    Raw names match case-insensitively. An absent optional column becomes a typed
    NULL; an absent identity or validity column raises. Other columns are dropped,
    except those named in ``keep``, which follow unchanged.
    """
    by_upper = {c.upper(): c for c in raw.columns}
    missing = [r for r in REQUIRED_RAW if r not in by_upper]
    if missing:
        raise ValueError(f"raw order lines lack required column(s): {', '.join(missing)}")
    types = {f.name: f.dataType for f in raw.schema.fields}
    exprs = []
    for name in CLEAN_ORDER:
        spec = BY_CLEAN_NAME[name]
        src = by_upper.get(spec.raw_name)
        if src is None:
            e = F.lit(None).cast(spec.dtype)
        elif types[src] == spec.dtype:
            e = _q(src)
        else:
            e = _q(src).try_cast(spec.dtype)
        if name == "OrderDate":
            e = parse_order_date(e, pattern)
        exprs.append(e.alias(name))
    return raw.select(*exprs, *[_q(c) for c in keep])


def fill_numeric(df: DataFrame, columns=NUMERIC_FILL_COLUMNS, value=0) -> DataFrame:
    """NULL, and NaN in doubles, become ``value`` in the given numeric columns."""
    types = {f.name: f.dataType for f in df.schema.fields}
    repl = {}
    for c in columns:
        if c not in types:
            continue
        if types[c] == DOUBLE:
            repl[c] = F.when(F.col(c).isNull() | F.isnan(c), F.lit(float(value))).otherwise(F.col(c))
        else:
            repl[c] = F.coalesce(F.col(c), F.lit(value).cast(types[c]))
    return df.withColumns(repl)


def fill_string(df: DataFrame, columns=STRING_FILL_COLUMNS, value: str = NA) -> DataFrame:
    """NULL becomes ``value`` in the given text columns; text is otherwise untouched."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value))
                           for c in columns if c in df.columns})


def is_valid() -> Column:
    """Validity of a typed, filled order line: a date, sales >= 0, quantity and MSRP > 0."""
    return F.coalesce(
        F.col("OrderDate").isNotNull() & (F.col("Sales") >= 0)
        & (F.col("QuantityOrdered") > 0) & (F.col("MSRP") > 0),
        F.lit(False))


def invalid_reason() -> Column:
    """The first validity rule an order line fails, or NULL when it passes."""
    return (F.when(F.col("OrderDate").isNull(), F.lit("date"))
            .when(~F.coalesce(F.col("Sales") >= 0, F.lit(False)), F.lit("sales"))
            .when(~F.coalesce(F.col("QuantityOrdered") > 0, F.lit(False)), F.lit("quantity"))
            .when(~F.coalesce(F.col("MSRP") > 0, F.lit(False)), F.lit("msrp")))


def survivor_order(columns: Iterable[str] = CLEAN_ORDER) -> list[Column]:
    """Preference among rows of one line key: valid, highest sales, then smallest values.

    Where only some ``columns`` are read, the values after the last of them can't change what is read.
    Without them in the order, Spark need not shuffle them.
    """
    read = {"MSRP" if c in DERIVED_COLUMNS else c for c in columns} - set(LINE_KEY)
    last = max((CLEAN_ORDER.index(c) for c in read), default=0)
    rest = [c for c in CLEAN_ORDER[:last + 1] if c not in LINE_KEY and c != "Sales"]
    return ([is_valid().desc(), F.col("Sales").desc_nulls_last()]
            + [F.col(c).asc_nulls_last() for c in rest])


def by_order(df: DataFrame) -> DataFrame:
    """The rows with a column ``__order``, dealt by it so that all lines of an order come to one partition.

    The lines of an order repeat its customer, address and date. Side by side they take far less room
    in a shuffle or a file than lines dealt by their whole key. Lines without an order number are no
    order and are dealt by the rest of their key. Rows that have ``__order`` were dealt before and stay where they are.
    """
    if "__order" in df.columns:
        return df
    order = F.coalesce("OrderNumber", F.hash("OrderLineNumber", "ProductCode"))
    return df.withColumn("__order", order).repartition("__order")


def ranked(df: DataFrame, *preference: Column) -> DataFrame:
    """The rows with their place ``__rank`` (from 1) by ``preference`` among those of the same line key."""
    w = Window.partitionBy("__order", *LINE_KEY).orderBy(*preference)
    return by_order(df).withColumn("__rank", F.row_number().over(w))


def dedup_order_lines(df: DataFrame, dealt: bool = False, columns: Iterable[str] = CLEAN_ORDER) -> DataFrame:
    """One row per (OrderNumber, OrderLineNumber, ProductCode), NULL keys equal; one shuffle by order.

    With ``dealt``, the column ``__order`` of ``by_order`` stays, so that later steps need not deal the rows again.
    ``columns`` are those that the caller reads of the result; others may be those of another copy.
    """
    kept = ranked(df, *survivor_order(columns)).where(F.col("__rank") == 1).drop("__rank")
    return kept if dealt else kept.drop("__order")


def duplicate_order_lines(df: DataFrame) -> DataFrame:
    """Every row that deduplication discards, with multiplicity, columns unchanged; one shuffle by order."""
    return ranked(df, *survivor_order()).where(F.col("__rank") > 1).drop("__rank", "__order")


def filter_valid(df: DataFrame) -> DataFrame:
    """Keep lines with a date, non-negative sales, positive quantity and positive MSRP."""
    return df.where(is_valid())


def invalid_order_lines(deduplicated: DataFrame) -> DataFrame:
    """Survivors of deduplication that fail validation, with the first failed rule."""
    return (deduplicated.withColumn("reason", invalid_reason())
            .where(F.col("reason").isNotNull()))


def raw_columns_only(df: DataFrame) -> DataFrame:
    """The 25 raw columns of a wider frame, in export order."""
    return df.select(*[_q(c) for c in RAW_NAMES])
