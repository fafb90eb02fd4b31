"""Monthly sales per country over the feed stream with bounded state.

Event time is the order month of each valid message. The watermark trails the
latest order month seen by a lateness allowance; once it passes a month, that
month's rows are final, emitted once (append mode) and its state dropped, and
later messages for it are ignored as too late. An order dated after its message
arrived is a mistake and is left out: one such date would end all earlier months.

Two event-time aggregations are chained: first the newest version of each line
key within its order month (so a correction replaces the version it corrects
instead of adding to it), then the money sum per month and country. A
correction that moves a line to another month counts in both months; with
bounded state there is no way to retract a month that is already final.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.cleaning import is_valid
from orderlens.operators.feed import ENVELOPE
from orderlens.plans.cleaning import typed_order_lines
from orderlens.schema import LINE_KEY

LATENESS = "62 days"


def monthly_sales_watermarked(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming plan: final (SalesYear, SalesMonth, Country, TotalSales) rows, append mode."""
    valid = typed_order_lines(stream, keep=ENVELOPE).where(is_valid())
    valid = valid.where(F.col("OrderDate") <= F.to_date("arrived_at"))
    timed = (valid.withColumn("month_start",
                              F.date_trunc("month", F.col("OrderDate").cast("timestamp")))
             .withWatermark("month_start", lateness))
    versions = timed.groupBy("month_start", *LINE_KEY).agg(
        F.max_by(F.struct("Sales", "Country"), F.struct("arrived_at", "feed_id")).alias("v"))
    monthly = versions.groupBy("month_start", F.col("v.Country").alias("Country")).agg(
        F.round(F.sum(F.col("v.Sales").cast("decimal(28,8)")), 2).cast("double")
        .alias("TotalSales"))
    return monthly.select(F.year("month_start").cast("int").alias("SalesYear"),
                          F.month("month_start").cast("int").alias("SalesMonth"),
                          "Country", "TotalSales")


def run_watermarked(stream: DataFrame, output: str, checkpoint: str,
                    lateness: str = LATENESS) -> DataFrame:
    """Append final months to Parquet at ``output``; returns the rows written so far."""
    query = (monthly_sales_watermarked(stream, lateness).writeStream.outputMode("append")
             .format("parquet").option("path", output)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return stream.sparkSession.read.schema(
        "SalesYear int, SalesMonth int, Country string, TotalSales double").parquet(output)
