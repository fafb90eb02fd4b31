"""The at-least-once order-line feed: messages, their validity, and line versions.

Rows sharing a ``feed_id`` are one message delivered more than once. A message is
cleaned like a raw order line and keyed by (OrderNumber, OrderLineNumber,
ProductCode). Per key, the valid message with the latest ``arrived_at`` (ties:
larger ``feed_id``) is the current version. Picking the newest version is a
maximum, so the result does not depend on the order and grouping in which messages
arrive, nor on how often.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlens.operators.cleaning import by_order, invalid_reason, is_valid, ranked
from orderlens.plans.cleaning import enrich, typed_order_lines
from orderlens.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, DATE_PATTERN, FEED_SCHEMA, LINE_KEY, PROFIT_MARGIN

ENVELOPE = ("feed_id", "batch_no", "arrived_at")
DELIVERED_SCHEMA = StructType([*CLEAN_SCHEMA.fields, *[f for f in FEED_SCHEMA.fields if f.name in ENVELOPE],
                               StructField("reason", StringType())])


def feed_redelivery_dedup(feed: DataFrame) -> DataFrame:
    """One row per feed_id; copies are identical, so any one serves."""
    return feed.dropDuplicates(["feed_id"])


def feed_messages(feed: DataFrame, pattern: str = DATE_PATTERN) -> DataFrame:
    """Distinct messages, typed and filled, with the envelope and ``is_valid``."""
    typed = typed_order_lines(feed_redelivery_dedup(feed), pattern, keep=ENVELOPE)
    return typed.withColumn("is_valid", is_valid())


def delivered_lines(feed: DataFrame, margin: float = PROFIT_MARGIN, pattern: str = DATE_PATTERN) -> DataFrame:
    """Every delivered row as a cleaned line with its envelope and the ``reason`` why it is invalid, if it is.

    Works row by row, so a stream can append the result to a table.
    """
    typed = typed_order_lines(feed, pattern, keep=ENVELOPE).withColumn("reason", invalid_reason())
    return enrich(typed, margin).select(*CLEAN_COLUMNS, *ENVELOPE, "reason")


def valid_messages(delivered: DataFrame) -> DataFrame:
    """The valid rows among delivered lines, redelivered copies included."""
    return delivered.where("reason is null").drop("reason")


def line_versions(delivered: DataFrame) -> DataFrame:
    """The valid messages among delivered lines, each once: versions of their line keys."""
    return valid_messages(delivered).dropDuplicates(["feed_id"])


def with_no_version(lines: DataFrame) -> DataFrame:
    """Cleaned lines that did not come from the feed; as versions they are older than any message.

    Lines that were dealt by order stay so.
    """
    return lines.select(*CLEAN_COLUMNS, F.lit(None).cast("long").alias("feed_id"), F.lit(None).cast("int").alias("batch_no"),
                        F.lit(None).cast("timestamp").alias("arrived_at"), *[c for c in lines.columns if c == "__order"])


def current_lines(versions: DataFrame, *preference: Column) -> DataFrame:
    """The newest version of every line key, as cleaned lines; copies of a version change nothing.

    ``preference`` decides among rows of a line that did not come from the feed.
    """
    newest = ranked(versions, F.desc_nulls_last("arrived_at"), F.desc_nulls_last("feed_id"), *preference)
    return newest.where("__rank = 1").select(*CLEAN_COLUMNS)


def line_history(versions: DataFrame) -> DataFrame:
    """Every version with the time it was current: ``valid_from`` its arrival, ``valid_to`` that of the next version.

    A line that did not come from the feed has no ``valid_from``; the newest version has no ``valid_to``.
    The lines as they were at any time t are those with valid_from <= t (or NULL) and valid_to > t (or NULL).
    """
    by_arrival = Window.partitionBy("__order", *LINE_KEY).orderBy(F.asc_nulls_first("arrived_at"), F.asc_nulls_first("feed_id"))
    return by_order(versions).select(*CLEAN_COLUMNS, "feed_id", F.col("arrived_at").alias("valid_from"),
                           F.lead("arrived_at").over(by_arrival).alias("valid_to"))


def feed_batch_audit(feed: DataFrame, pattern: str = DATE_PATTERN) -> DataFrame:
    """Per batch_no: rows, distinct messages, invalid messages, first and last arrival.

    Two aggregations, each combined before its shuffle: first per message (folding
    redelivered copies), then per batch.
    """
    typed = typed_order_lines(feed, pattern, keep=ENVELOPE).withColumn("__bad", ~is_valid())
    per_message = typed.groupBy("batch_no", "feed_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("__bad").alias("bad"),
        F.min("arrived_at").alias("lo"), F.max("arrived_at").alias("hi"))
    return (per_message.groupBy("batch_no").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("messages"),
        F.count_if(F.col("bad")).cast("long").alias("invalid_messages"),
        F.min("lo").alias("first_arrival"), F.max("hi").alias("last_arrival"))
        .orderBy("batch_no"))
