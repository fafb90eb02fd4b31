"""Headline figures for any range of days, answered from stored parts instead of order lines.

Sums are stored per day and per month: a range is the sum of its whole months and of the days
beside them. Distinct orders and customers don't add up like that. Each of their active days
is stored with the active day before it, counted per pair of days, since a range holds
exactly as many different ones as it has active days whose previous one lies before the range.
The size of all parts depends on the calendar, the countries and the product lines, not on the orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.money import exact

# Day numbers count from here; 22 binary digits hold all days up to the year 9999.
ORIGIN, DIGITS = "0001-01-01", 22
RANGE = ["first_day", "last_day"]


def store_range_figures(lines: DataFrame, place: str) -> None:
    """Write the parts from which ``date_range_kpis`` answers to folders under ``place``."""
    month = F.trunc("OrderDate", "month")
    daily = lines.groupBy(F.col("OrderDate").alias("start"), "Country").agg(F.sum(exact("Sales")).alias("sales"))
    monthly = lines.groupBy(month.alias("start"), "Country").agg(F.round(F.sum(exact("Sales")), 2).alias("sales"))
    _write(daily.withColumn("whole_month", F.lit(False)).unionByName(
        monthly.groupBy("start").agg(F.sum("sales").alias("sales")).withColumn("whole_month", F.lit(True)),
        allowMissingColumns=True), f"{place}/sales")

    measures = [F.sum(exact("Profit")).alias("profit"), F.sum(F.col("DISCOUNT").cast("decimal(28,18)")).alias("discount"),
                F.count("DISCOUNT").alias("discounts"), F.count("*").alias("n")]
    starts = F.array(F.struct(F.col("OrderDate").alias("start"), F.lit(False).alias("whole_month")),
                     F.struct(month.alias("start"), F.lit(True).alias("whole_month")))
    by_day = lines.groupBy("OrderDate", "ProductLine").agg(*measures)
    _write(by_day.select("*", F.inline(starts)).groupBy("start", "whole_month", "ProductLine").agg(
        *[F.sum(c).alias(c) for c in ("profit", "discount", "discounts", "n")]), f"{place}/product_lines")

    active = _active_days(lines, "OrderNumber", "orders").unionByName(_active_days(lines, "CustomerName", "customers"))
    nodes = F.transform(F.sequence(F.lit(0), F.lit(DIGITS)), lambda level: F.struct(
        level.alias("level"), F.call_function("shiftright", F.col("previous"), level).alias("node")))
    # Days before a number are made of nodes of even number only.
    _write(active.select("what", "day", "n", F.inline(nodes)).where("node % 2 = 0")
           .groupBy("what", "level", "node", "day").agg(F.sum("n").alias("n")), f"{place}/active_days")


def _write(parts: DataFrame, path: str) -> None:
    parts.write.parquet(path)


def _day_number(day: Column) -> Column:
    return F.date_diff(day, F.lit(ORIGIN).cast("date")) + 1


def _active_days(lines: DataFrame, key: str, what: str) -> DataFrame:
    """How many values of ``key`` are active on ``day`` and were last active on ``previous`` (0: never before)."""
    days = lines.where(F.col(key).isNotNull()).select(key, _day_number(F.col("OrderDate")).alias("day")).distinct()
    previous = F.lag("day", 1, 0).over(Window.partitionBy(key).orderBy("day"))
    return (days.withColumn("previous", previous).groupBy("previous", "day").agg(F.count("*").alias("n"))
            .withColumn("what", F.lit(what)))


def date_range_kpis(ranges: DataFrame, place: str) -> DataFrame:
    """``ranges(request_id, first_day, last_day)``, both days included, with the figures of the lines in each.

    Sales, profit and counts are those that the reports would give for these lines alone; the mean
    discount weighs product lines equally. Ranges without lines have counts of 0 and NULL otherwise.
    """
    spark = ranges.sparkSession
    asked = ranges.select(*RANGE).where("first_day <= last_day").distinct()
    parts = asked.select(*RANGE, F.inline(_parts_of_range()))
    sales = (parts.join(spark.read.parquet(f"{place}/sales"), ["start", "whole_month"])
             .groupBy(*RANGE, F.trunc("start", "month"), "Country").agg(F.round(F.sum("sales"), 2).alias("sales"))
             .groupBy(*RANGE).agg(F.sum("sales").cast("double").alias("total_sales")))
    by_line = (parts.join(spark.read.parquet(f"{place}/product_lines"), ["start", "whole_month"])
               .groupBy(*RANGE, "ProductLine").agg(*[F.sum(c).alias(c) for c in ("profit", "discount", "discounts", "n")]))
    measures = by_line.groupBy(*RANGE).agg(
        F.sum(F.when(F.col("profit") > 0, F.round("profit", 2))).cast("double").alias("total_profit"),
        F.avg(F.col("discount").cast("double") / F.col("discounts")).alias("avg_discount"), F.sum("n").alias("order_lines"))
    answered = (ranges.join(sales, RANGE, "left").join(measures, RANGE, "left")
                .join(_distinct_in_range(spark, asked, f"{place}/active_days"), RANGE, "left"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("order_lines", "distinct_orders", "customers")]
    return answered.select("request_id", *RANGE, "total_sales", "total_profit", "avg_discount", *counts)


def _parts_of_range() -> Column:
    """The whole months of a range and the days beside them, as ``(start, whole_month)``."""
    first, last = F.col("first_day"), F.col("last_day")

    def in_whole_month(day: Column) -> Column:
        return (F.trunc(day, "month") >= first) & (F.last_day(day) <= last)

    def named(days: Column, whole_month: bool) -> Column:
        return F.transform(days, lambda d: F.struct(d.alias("start"), F.lit(whole_month).alias("whole_month")))

    months = F.filter(F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("interval 1 month")), in_whole_month)
    edges = F.array_union(F.sequence(first, F.least(last, F.last_day(first))),
                          F.sequence(F.greatest(first, F.trunc(last, "month")), last))
    return F.concat(named(months, True), named(F.filter(edges, lambda d: ~in_whole_month(d)), False))


def _distinct_in_range(spark: SparkSession, asked: DataFrame, path: str) -> DataFrame:
    """Different orders and customers of each range.

    These are the active days up to the last day less those before the first, counting only days whose
    previous one lies before the first. The days before a number are one node for each of its
    binary digits that is 1. Within a node, a running count over stored and asked days gives each sum.
    """
    first, last = _day_number(F.col("first_day")), _day_number(F.col("last_day"))
    levels = F.filter(F.sequence(F.lit(0), F.lit(DIGITS)), lambda i: F.call_function("shiftright", first, i) % 2 == 1)
    points = F.array(F.struct(last.alias("day"), F.lit(1).alias("sign")), F.struct((first - 1).alias("day"), F.lit(-1).alias("sign")))
    wanted = (asked.withColumn("level", F.explode(levels)).withColumn("node", F.call_function("shiftright", first, F.col("level")) - 1)
              .select("*", F.inline(points)).withColumn("what", F.explode(F.array(F.lit("orders"), F.lit("customers")))))
    so_far = Window.partitionBy("what", "level", "node").orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    counted = (spark.read.parquet(path).unionByName(wanted, allowMissingColumns=True)
               .withColumn("so_far", F.coalesce(F.sum("n").over(so_far), F.lit(0))).where("sign is not null"))
    totals = {"distinct_orders": "orders", "customers": "customers"}
    return counted.groupBy(*RANGE).agg(*[
        F.sum(F.when(F.col("what") == what, F.col("sign") * F.col("so_far"))).alias(name) for name, what in totals.items()])
