"""Monthly figures that compare: order value, growth, and what changed between two reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import calendar_parts
from orderlens.functions.money import exact, money_sum
from orderlens.operators.dashboard import monthly_sales_all_countries
from orderlens.operators.reports import monthly_sales_by_region
from orderlens.schema import ALL_COUNTRIES, LINE_KEY

PERIOD = ["SalesYear", "SalesMonth", "Country"]
COMPARED_COLUMNS = (*LINE_KEY, "OrderDate", "Country", "Sales")  # all that report_changes reads


def order_value_and_growth(lines: DataFrame) -> DataFrame:
    """Sales, orders, average order value and growth per month and country, and for all countries together.

    Growth is the change against the month before and the same month a year before, as a fraction of
    the earlier sales; NULL where that month has no sales to compare with. ``lines`` is read
    several times and should be stored or cached.
    """
    year, month = calendar_parts("OrderDate")
    dated = lines.select(year.alias("SalesYear"), month.alias("SalesMonth"), "Country", "OrderNumber")
    orders = F.count_distinct("OrderNumber").cast("long").alias("Orders")
    everywhere = F.lit(ALL_COUNTRIES).alias("Country")
    own = F.col("Country") != ALL_COUNTRIES

    monthly = monthly_sales_by_region(lines, ordered=False)
    sales = monthly.where(own).unionByName(
        monthly_sales_all_countries(monthly).select("SalesYear", "SalesMonth", everywhere, "TotalSales"))
    counted = dated.where(own).groupBy(*PERIOD).agg(orders).unionByName(
        dated.groupBy("SalesYear", "SalesMonth").agg(orders).select("SalesYear", "SalesMonth", everywhere, "Orders"))

    by_month = Window.partitionBy("Country").orderBy(F.col("SalesYear") * 12 + F.col("SalesMonth"))

    def growth(months: int) -> Column:
        earlier = F.max("TotalSales").over(by_month.rangeBetween(-months, -months))
        return F.when(earlier != 0, (F.col("TotalSales") - earlier) / earlier)

    value = F.when(F.col("Orders") != 0, F.col("TotalSales") / F.col("Orders"))
    return sales.join(counted, PERIOD).select(
        *PERIOD, "TotalSales", "Orders", value.alias("AverageOrderValue"),
        growth(1).alias("MonthGrowth"), growth(12).alias("YearGrowth"))


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Months and countries whose sales differ between two states of the cleaned lines.

    ``NewSales`` is the part of ``Change`` from line keys that ``before`` lacks; the rest are corrections.
    """
    then, now = (monthly_sales_by_region(lines, ordered=False).withColumnRenamed("TotalSales", name)
                 for lines, name in ((before, "SalesBefore"), (after, "SalesAfter")))
    known = before.select(*[F.col(k).alias(f"known_{k}") for k in LINE_KEY])
    year, month = calendar_parts("OrderDate")
    new = (after.join(known, [after[k].eqNullSafe(known[f"known_{k}"]) for k in LINE_KEY], "left_anti")
           .groupBy(year.alias("SalesYear"), month.alias("SalesMonth"), "Country").agg(money_sum("Sales").alias("NewSales")))
    zero = F.lit(0.0)
    change = F.round(exact(F.coalesce("SalesAfter", zero)) - exact(F.coalesce("SalesBefore", zero)), 2).cast("double")
    return (then.join(now, PERIOD, "full").where(~F.col("SalesBefore").eqNullSafe(F.col("SalesAfter")))
            .join(new, PERIOD, "left")
            .select(*PERIOD, "SalesBefore", "SalesAfter", change.alias("Change"), F.coalesce("NewSales", zero).alias("NewSales")))
