"""Order lines fed by the order-line feed, kept as all their versions in plain Parquet tables.

Under ``root`` lie ``starting`` (the lines before the feed, copies included), ``delivered`` (every feed row applied
so far, cleaned) and ``progress`` (the last ``batch_no`` of each finished run). Tables are only
appended to. A run's rows count once its progress is written, so one that stops before changes
nothing; what it left behind is delivered again by the next run, and copies never count twice.
Starting lines are deduplicated together with the messages, when the lines are read: one shuffle for both.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import feed as FD
from orderlens.operators.cleaning import dedup_order_lines, survivor_order
from orderlens.schema import CLEAN_COLUMNS, DATE_PATTERN, PROFIT_MARGIN
from orderlens.workspace import is_folder

BEFORE_ANY = -(1 << 31)


class LineHistory:
    """All versions of all lines under ``root``; opening it again continues after the last finished run."""

    def __init__(self, spark: SparkSession, root: str, margin: float = PROFIT_MARGIN, pattern: str = DATE_PATTERN):
        self.spark, self.root, self.margin, self.pattern = spark, root.rstrip("/"), margin, pattern

    def last_batch(self) -> int | None:
        """The last applied ``batch_no``, ``BEFORE_ANY`` if there are only starting lines, None if there is nothing."""
        path = f"{self.root}/progress"
        if not is_folder(self.spark, path):
            return None
        return self.spark.read.schema("batch_no int").json(path).agg(F.max("batch_no")).first()[0]

    def _finish(self, batch_no: int) -> None:
        self.spark.createDataFrame([(batch_no,)], "batch_no int").coalesce(1).write.mode("append").json(f"{self.root}/progress")

    def start(self, lines: DataFrame) -> None:
        """Store the cleaned lines that the feed corrects, unless that was done before.

        They may still hold several rows of a line; the one that deduplication prefers counts.
        """
        if self.last_batch() is None:
            FD.with_no_version(lines).write.mode("append").option("compression", "zstd").parquet(f"{self.root}/starting")
            self._finish(BEFORE_ANY)

    def apply_feed(self, feed: DataFrame, through_batch: int | None = None) -> int:
        """Append the batches after the last applied one, up to ``through_batch``; returns the last one applied.

        The feed is read once: the last batch is noted while its rows are stored.
        """
        done = self.last_batch()
        if done is None:
            raise RuntimeError("start the history before applying feed rows")
        pending = feed.where(F.col("batch_no") > done)
        if through_batch is not None:
            pending = pending.where(F.col("batch_no") <= through_batch)
        if pending.isEmpty():
            return done
        stored = Observation()
        delivered = FD.delivered_lines(pending, self.margin, self.pattern).observe(stored, F.max("batch_no").alias("last"))
        delivered.write.mode("append").option("compression", "zstd").parquet(f"{self.root}/delivered")
        last = stored.get["last"]
        self._finish(last)
        return last

    def delivered(self) -> DataFrame:
        """Every applied feed row as a cleaned line, with the reason if it is invalid."""
        last = self.last_batch()
        if last in (None, BEFORE_ANY):
            return self.spark.createDataFrame([], FD.DELIVERED_SCHEMA)
        return self.spark.read.schema(FD.DELIVERED_SCHEMA).parquet(f"{self.root}/delivered").where(F.col("batch_no") <= last)

    def _starting(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/starting")

    def versions(self) -> DataFrame:
        """Starting lines and valid messages: all versions of all lines."""
        return dedup_order_lines(self._starting()).unionByName(FD.line_versions(self.delivered()))

    def current(self, columns: Iterable[str] = CLEAN_COLUMNS) -> DataFrame:
        """The newest version of every line, or only some ``columns`` of it."""
        versions = self._starting().unionByName(FD.valid_messages(self.delivered()))
        return FD.current_lines(versions, *survivor_order(columns)).select(*columns)

    def invalid_messages(self) -> DataFrame:
        """The messages that failed validation, with the first failed rule."""
        return self.delivered().where("reason is not null").dropDuplicates(["feed_id"])
