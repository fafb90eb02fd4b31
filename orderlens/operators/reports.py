"""The six sales reports over cleaned order lines.

Each report is one grouped aggregate (partial aggregation before the shuffle, so
a customer or country holding a large share of the lines costs no more than any
other) or one filter. Money totals are exact decimal sums rounded to the cent;
ties in every sort are broken by the remaining output columns so that results,
and top-k membership, are repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import calendar_parts
from orderlens.functions.money import exact, money_sum
from orderlens.schema import MIN_DISCOUNT, MIN_PROFIT, SALES_THRESHOLD, TOP_K


def _in_order(df: DataFrame, ordered: bool, *keys) -> DataFrame:
    """Sort into report order, unless the caller stores or aggregates the rows.

    Stored Parquet keeps no row order, so sorting before a write only adds a
    range shuffle; readers sort what they read.
    """
    return df.orderBy(*keys) if ordered else df


def monthly_sales_by_region(lines: DataFrame, ordered: bool = True) -> DataFrame:
    """Total sales per calendar year, month and Country of the order date ("region")."""
    year, month = calendar_parts("OrderDate")
    out = (lines.groupBy(year.alias("SalesYear"), month.alias("SalesMonth"), "Country")
           .agg(money_sum("Sales").alias("TotalSales")))
    return _in_order(out, ordered, "SalesYear", "SalesMonth", F.desc("TotalSales"), "Country")


def monthly_sales_text_keys(lines: DataFrame) -> DataFrame:
    """The monthly report with year and month as zero-padded text ('2021', '03')."""
    return (lines.groupBy(F.date_format("OrderDate", "yyyy").alias("SalesYear"),
                          F.date_format("OrderDate", "MM").alias("SalesMonth"), "Country")
            .agg(money_sum("Sales").alias("TotalSales"))
            .orderBy("SalesYear", "SalesMonth", F.desc("TotalSales"), "Country"))


def category_wise_avg_discount(lines: DataFrame, ordered: bool = True) -> DataFrame:
    """Unweighted mean DISCOUNT per ProductLine, four places."""
    out = lines.groupBy("ProductLine").agg(F.round(F.avg("DISCOUNT"), 4).alias("AverageDiscount"))
    return _in_order(out, ordered, F.desc("AverageDiscount"), "ProductLine")


def profitable_categories(lines: DataFrame, min_profit: float = MIN_PROFIT,
                          ordered: bool = True) -> DataFrame:
    """Total profit per ProductLine, kept when the exact total exceeds ``min_profit``."""
    out = (lines.groupBy("ProductLine")
           .agg(F.sum(exact("Profit")).alias("__exact"))
           .where(F.col("__exact") > F.lit(min_profit).cast("decimal(38,8)"))
           .select("ProductLine", F.round("__exact", 2).cast("double").alias("TotalProfit")))
    return _in_order(out, ordered, F.desc("TotalProfit"), "ProductLine")


def customers_high_discount(lines: DataFrame, min_discount: float = MIN_DISCOUNT,
                            ordered: bool = True) -> DataFrame:
    """Customers whose unrounded mean discount exceeds ``min_discount``."""
    out = (lines.groupBy("CustomerName")
           .agg(F.avg("DISCOUNT").alias("__avg"), money_sum("Sales").alias("TotalSales"))
           .where(F.col("__avg") > F.lit(float(min_discount)))
           .select("CustomerName", F.round("__avg", 4).alias("AverageDiscountUsed"), "TotalSales"))
    return _in_order(out, ordered, F.desc("AverageDiscountUsed"), "CustomerName")


def sales_above_threshold(lines: DataFrame, threshold: float = SALES_THRESHOLD,
                          ordered: bool = True) -> DataFrame:
    """Single order lines with Sales strictly above ``threshold``, largest first."""
    out = (lines.where(F.col("Sales") > F.lit(float(threshold)))
           .select("OrderNumber", "OrderDate", "CustomerName", "ProductLine", "Sales"))
    return _in_order(out, ordered, F.desc("Sales"), F.asc_nulls_last("OrderNumber"),
                     F.asc_nulls_last("OrderDate"), "CustomerName", "ProductLine")


def top_customers_by_profit(lines: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` customers with the largest total profit; a top-k, not a full sort."""
    return (lines.groupBy("CustomerName")
            .agg(money_sum("Profit").alias("TotalProfit"))
            .orderBy(F.desc("TotalProfit"), "CustomerName")
            .limit(k))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over a relation ``lines`` of cleaned order lines.

def _money(c: str) -> str:
    return f"CAST(round(sum(CAST({c} AS DECIMAL(28,8))), 2) AS DOUBLE)"


MONTHLY_SALES_BY_REGION_SQL = f"""
SELECT CAST(year(OrderDate) AS INTEGER) AS SalesYear, CAST(month(OrderDate) AS INTEGER) AS SalesMonth,
       Country, {_money('Sales')} AS TotalSales
FROM lines GROUP BY ALL
ORDER BY SalesYear, SalesMonth, TotalSales DESC, Country
"""

MONTHLY_SALES_TEXT_KEYS_SQL = f"""
SELECT strftime(OrderDate, '%Y') AS SalesYear, strftime(OrderDate, '%m') AS SalesMonth,
       Country, {_money('Sales')} AS TotalSales
FROM lines GROUP BY ALL
ORDER BY SalesYear, SalesMonth, TotalSales DESC, Country
"""

CATEGORY_WISE_AVG_DISCOUNT_SQL = """
SELECT ProductLine, round(avg(DISCOUNT), 4) AS AverageDiscount
FROM lines GROUP BY ProductLine ORDER BY AverageDiscount DESC, ProductLine
"""

PROFITABLE_CATEGORIES_SQL = """
SELECT ProductLine, CAST(round(sum(CAST(Profit AS DECIMAL(28,8))), 2) AS DOUBLE) AS TotalProfit
FROM lines GROUP BY ProductLine
HAVING sum(CAST(Profit AS DECIMAL(28,8))) > 0
ORDER BY TotalProfit DESC, ProductLine
"""

CUSTOMERS_HIGH_DISCOUNT_SQL = f"""
SELECT CustomerName, round(avg(DISCOUNT), 4) AS AverageDiscountUsed, {_money('Sales')} AS TotalSales
FROM lines GROUP BY CustomerName
HAVING avg(DISCOUNT) > CAST(0.10 AS DOUBLE)
ORDER BY AverageDiscountUsed DESC, CustomerName
"""

SALES_ABOVE_THRESHOLD_SQL = """
SELECT OrderNumber, OrderDate, CustomerName, ProductLine, Sales
FROM lines WHERE Sales > 5000
ORDER BY Sales DESC, OrderNumber NULLS LAST, OrderDate NULLS LAST, CustomerName, ProductLine
"""

TOP_10_CUSTOMERS_BY_PROFIT_SQL = f"""
SELECT CustomerName, {_money('Profit')} AS TotalProfit
FROM lines GROUP BY CustomerName
ORDER BY TotalProfit DESC, CustomerName LIMIT 10
"""
