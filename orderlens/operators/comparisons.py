"""Order lines compared with others: by quantile, by subtotal, by earlier purchase and by time between orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import calendar_parts
from orderlens.functions.money import exact
from orderlens.schema import NA

HIGH_VALUE_COLUMNS = ("OrderNumber", "OrderLineNumber", "ProductCode", "OrderDate", "CustomerName", "ProductLine", "Sales")


def high_value_by_product_line(lines: DataFrame, share: float = 0.95, accuracy: int = 10_000) -> DataFrame:
    """Lines whose sales exceed the ``share`` quantile of their own product line, with that ``Threshold``.

    Quantiles come from sketches that are merged across partitions, so no product line is sorted
    in one place. A threshold is a sales value of its product line and lies at most one
    ``accuracy``-th of its lines away from the exact place. The thresholds, one row for each of the
    few product lines, go to the lines; dealing the lines by product line would sort a whole one in one task.
    """
    thresholds = lines.groupBy("ProductLine").agg(F.percentile_approx("Sales", share, accuracy).alias("Threshold"))
    return (lines.join(F.broadcast(thresholds), "ProductLine").where(F.col("Sales") > F.col("Threshold"))
            .select(*HIGH_VALUE_COLUMNS, "Threshold"))


PURCHASE_COLUMNS = ("CustomerName", "ProductCode", "OrderDate", "Sales", "QuantityOrdered")


def _orders_per_mix(lines: DataFrame, dimensions: list[str]) -> DataFrame:
    """``Orders`` for every mix of values of every choice of ``dimensions``, numbered ``choice`` as by ``grouping_id``.

    The mixes of an order are gathered first. It then counts once in each, and only counts are shuffled.
    """
    def mixes(choice: int) -> Column:
        kept = [not choice >> place & 1 for place in reversed(range(len(dimensions)))]
        return F.transform("found", lambda mix: F.struct(F.lit(choice).cast("long").alias("choice"), *[
            F.when(F.lit(keep), mix[name]).alias(name) for name, keep in zip(dimensions, kept, strict=True)]))

    orders = lines.groupBy("OrderNumber").agg(F.collect_set(F.struct(*dimensions)).alias("found"))
    every = F.flatten(F.array(*[F.array_distinct(mixes(choice)) for choice in range(1 << len(dimensions))]))
    return orders.select("OrderNumber", F.inline(every)).groupBy("choice", *dimensions).agg(F.count("OrderNumber").alias("Orders"))


def sales_cube(lines: DataFrame) -> DataFrame:
    """Sales, profit, mean discount, lines and orders for every mix of month, country and product line.

    NULL in a dimension means all of its values together. Sums of subtotals are built from those of the
    finest mixes; orders, which can be in several, are counted for each.
    """
    dimensions = ["Month", "Country", "ProductLine"]
    dated = lines.withColumn("Month", F.trunc("OrderDate", "month"))
    finest = dated.groupBy(*dimensions).agg(
        F.sum(exact("Sales")).alias("sales"), F.sum(exact("Profit")).alias("profit"),
        F.sum(F.col("DISCOUNT").cast("decimal(28,18)")).alias("discount"), F.count("*").alias("n"))
    sums = finest.cube(*dimensions).agg(F.grouping_id().alias("choice"), *[F.sum(c).alias(c) for c in ("sales", "profit", "discount", "n")])
    both = sums.unionByName(_orders_per_mix(dated, dimensions), allowMissingColumns=True)
    year, month = calendar_parts("Month")
    return both.groupBy("choice", *dimensions).agg(
        F.round(F.max("sales"), 2).cast("double").alias("TotalSales"), F.round(F.max("profit"), 2).cast("double").alias("TotalProfit"),
        (F.max("discount").cast("double") / F.max("n")).alias("AverageDiscount"), F.max("n").alias("OrderLines"),
        F.max("Orders").alias("Orders")).select(
        year.alias("SalesYear"), month.alias("SalesMonth"), "Country", "ProductLine", "TotalSales", "TotalProfit", "AverageDiscount",
        "OrderLines", "Orders")


def customer_price_changes(lines: DataFrame) -> DataFrame:
    """What a customer paid for a product on each day, beside the price of their last earlier purchase of it.

    The lines of one day are one purchase at their mean price. Lines without a customer, product
    or sales are left out. Lines are dealt by customer and product once, for the days and for the comparison.
    """
    named = lines.where((F.col("CustomerName") != NA) & (F.col("ProductCode") != NA) & (F.col("Sales") != 0))
    days = named.repartition("CustomerName", "ProductCode").groupBy("CustomerName", "ProductCode", "OrderDate").agg(
        (F.sum(exact("Sales")).cast("double") / F.sum("QuantityOrdered")).alias("UnitPrice"))
    purchases = Window.partitionBy("CustomerName", "ProductCode").orderBy("OrderDate")
    return (days.withColumns({"PreviousDate": F.lag("OrderDate").over(purchases), "PreviousPrice": F.lag("UnitPrice").over(purchases)})
            .withColumn("PriceRatio", F.col("UnitPrice") / F.col("PreviousPrice")))


def lapsed_customers(lines: DataFrame, today: date | None, days: int = 180) -> DataFrame:
    """Order dates that more than ``days`` days without another order of the customer followed.

    Where the customer has not come back, the days count up to ``today`` and ``ReturnDate`` is NULL.
    """
    dates = lines.where(F.col("CustomerName") != NA).select("CustomerName", F.col("OrderDate").alias("LastOrderDate")).distinct()
    following = F.lead("LastOrderDate").over(Window.partitionBy("CustomerName").orderBy("LastOrderDate"))
    until = F.coalesce("ReturnDate", F.lit(today).cast("date"))
    return dates.withColumn("ReturnDate", following).where(F.date_diff(until, "LastOrderDate") > days)
