"""The order-line feed as a stream, appended to a table that reports are read from.

Each delivered row is cleaned as it arrives and written by Spark's file sink. The stream's
checkpoint and the sink's own log make sure that a restart neither loses nor repeats one. What is
current follows from all versions at the time of reading, so late and out-of-order corrections
need no special care.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.operators import dashboard as D
from orderlens.operators.feed import current_lines, delivered_lines, valid_messages
from orderlens.plans.report_set import build_reports
from orderlens.schema import FEED_SCHEMA, LINE_KEY
from orderlens.workspace import is_folder


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                     schema: StructType = FEED_SCHEMA) -> DataFrame:
    """The table at ``path``, a folder of Parquet files or a single file, as a streaming DataFrame."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if not is_folder(spark, path):
        path, _, name = path.rstrip("/").rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(path)


def append_stream(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Append everything the stream has now to the Parquet table, then stop; returns the whole table."""
    query = (stream.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    spark = stream.sparkSession
    return spark.read.schema(stream.schema).parquet(table) if is_folder(spark, table) else spark.createDataFrame([], stream.schema)


def run_feed_stream(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Take in everything the feed has now; returns all delivered lines so far."""
    return append_stream(delivered_lines(stream), table, checkpoint)


def current(delivered: DataFrame) -> DataFrame:
    """The newest valid version of every line that was delivered."""
    return current_lines(valid_messages(delivered))


def kpis(lines: DataFrame) -> DataFrame:
    """total_sales, total_profit (profitable product lines), order_lines, distinct_orders."""
    built = build_reports(lines, ordered=False)
    return D.kpi_values(built["monthly_sales_by_region"], built["profitable_categories"],
                        built["category_wise_avg_discount"], lines).drop("avg_discount")


def cleaning_audit(delivered: DataFrame) -> DataFrame:
    """rows, redelivered_rows, invalid_messages, superseded_messages, current_lines."""
    messages = delivered.groupBy("feed_id").agg(F.count("*").alias("copies"), F.count("reason").alias("bad")).agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("rows"), F.count("*").alias("messages"),
        F.count_if(F.col("bad") > 0).alias("invalid_messages"))
    lines = delivered.where("reason is null").select(*LINE_KEY).distinct().agg(F.count("*").alias("current_lines"))
    names = ("rows", "messages", "invalid_messages", "current_lines")
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (messages, lines)).agg(*[F.max(c).alias(c) for c in names])
    return both.select("rows", (F.col("rows") - F.col("messages")).alias("redelivered_rows"), "invalid_messages", (
        F.col("messages") - F.col("invalid_messages") - F.col("current_lines")).alias("superseded_messages"), "current_lines")
