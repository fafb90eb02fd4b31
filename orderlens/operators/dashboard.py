"""Second-level views of the dashboard, computed from the (stored) reports.

They read reports, not order lines, so each is cheap whatever the input size:
the monthly report is bounded by months times countries, the category reports by
product lines, the top-k report by k. The exceptions are ``high_value_orders``
and friends, which follow ``sales_above_threshold`` and grow with the input;
they stay distributed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.labels import (
    currency_label,
    grouped_count,
    millions_label,
    percent_label,
    percent_text,
    short_label,
)
from orderlens.functions.money import money_sum
from orderlens.schema import ALL_COUNTRIES, HEAD_ROWS, TOP_K

MONTHLY_ORDER = ("SalesYear", "SalesMonth")


def monthly_sales_for_country(monthly: DataFrame, country: str) -> DataFrame:
    """One country's monthly series; exact, case-sensitive match, bound as a literal."""
    return (monthly.where(F.col("Country") == F.lit(country))
            .select("SalesYear", "SalesMonth", "TotalSales")
            .orderBy(*MONTHLY_ORDER))


def monthly_sales_all_countries(monthly: DataFrame) -> DataFrame:
    """Monthly totals summed over all countries from the report's rounded rows."""
    return (monthly.groupBy(*MONTHLY_ORDER).agg(money_sum("TotalSales").alias("TotalSales"))
            .orderBy(*MONTHLY_ORDER))


def monthly_sales_granular(monthly: DataFrame) -> DataFrame:
    """The whole monthly report ordered by period, then country name."""
    return monthly.orderBy("SalesYear", "SalesMonth", "Country")


def monthly_sales_head(monthly: DataFrame, n: int = HEAD_ROWS) -> DataFrame:
    """First ``n`` rows of the monthly report in report order (a top-n, no full sort)."""
    return monthly.orderBy("SalesYear", "SalesMonth", F.desc("TotalSales"), "Country").limit(n)


def kpi_total_sales(monthly: DataFrame) -> DataFrame:
    return monthly.agg(money_sum("TotalSales").alias("total_sales"))


def kpi_total_profit(profitable: DataFrame) -> DataFrame:
    return profitable.agg(money_sum("TotalProfit").alias("total_profit"))


def kpi_avg_discount(category_discounts: DataFrame) -> DataFrame:
    """Plain mean of the per-product-line averages, each line of business weighted equally."""
    return category_discounts.agg(
        (F.sum(F.col("AverageDiscount").cast("decimal(28,8)")).cast("double")
         / F.count("AverageDiscount")).alias("avg_discount"))


def kpi_total_orders(lines: DataFrame) -> DataFrame:
    """Number of cleaned lines and of distinct non-NULL order numbers."""
    return lines.agg(F.count(F.lit(1)).cast("long").alias("order_lines"),
                     F.count_distinct("OrderNumber").cast("long").alias("distinct_orders"))


def approx_distinct_orders(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct order numbers; mergeable across partitions."""
    return lines.agg(F.approx_count_distinct("OrderNumber", rsd).cast("long")
                     .alias("distinct_orders"))


def kpi_values(monthly: DataFrame, profitable: DataFrame, category_discounts: DataFrame,
               lines: DataFrame) -> DataFrame:
    """total_sales, total_profit, avg_discount, order_lines, distinct_orders in one row.

    The four one-row inputs are stacked and folded, not cross-joined.
    """
    cols = ("total_sales", "total_profit", "avg_discount", "order_lines", "distinct_orders")
    parts = [kpi_total_sales(monthly), kpi_total_profit(profitable),
             kpi_avg_discount(category_discounts), kpi_total_orders(lines)]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def kpi_cards(kpis: DataFrame) -> DataFrame:
    """The four headline cards as display strings."""
    return kpis.select(millions_label("total_sales").alias("totalSales"),
                       millions_label("total_profit").alias("totalProfit"),
                       percent_label("avg_discount").alias("avgDiscount"),
                       grouped_count("order_lines").alias("totalOrders"))


def high_value_orders(above: DataFrame) -> DataFrame:
    """Order number, customer and sales of the high-value lines, largest first, no limit."""
    return (above.select("OrderNumber", "CustomerName", "Sales")
            .orderBy(F.desc("Sales"), F.asc_nulls_last("OrderNumber"), "CustomerName"))


def stored_top_customers(top: DataFrame, k: int = TOP_K) -> DataFrame:
    return top.orderBy(F.desc("TotalProfit"), "CustomerName").limit(k)


def stored_category_discounts(category_discounts: DataFrame) -> DataFrame:
    return category_discounts.orderBy(F.desc("AverageDiscount"), "ProductLine")


def stored_profitable_categories(profitable: DataFrame) -> DataFrame:
    return profitable.orderBy(F.desc("TotalProfit"), "ProductLine")


def country_options(monthly: DataFrame) -> DataFrame:
    """Distinct countries plus 'All Countries', sorted together by code point."""
    sentinel = monthly.sparkSession.range(1).select(F.lit(ALL_COUNTRIES).alias("Country"))
    return monthly.select("Country").unionByName(sentinel).distinct().orderBy("Country")


def period_label():
    return F.format_string("%04d-%02d", F.col("SalesYear"), F.col("SalesMonth"))


def monthly_series_labels(series: DataFrame) -> DataFrame:
    """A monthly series labelled 'YYYY-MM', ordered by label; no months are added."""
    return series.select(period_label().alias("Period"), "TotalSales").orderBy("Period")


def country_series_labels(monthly: DataFrame) -> DataFrame:
    """Every country's labelled monthly series at once."""
    return (monthly.select("Country", period_label().alias("Period"), "TotalSales")
            .orderBy("Country", "Period"))


def customer_labels(lines: DataFrame, width: int = 20) -> DataFrame:
    return (lines.select("CustomerName").distinct()
            .select("CustomerName", short_label("CustomerName", width).alias("label")))


def discount_percent(category_discounts: DataFrame) -> DataFrame:
    return category_discounts.select(
        "ProductLine", percent_text("AverageDiscount").alias("discount_percent"))


def currency_labels(above: DataFrame) -> DataFrame:
    return above.select("Sales").distinct().select("Sales", currency_label("Sales").alias("label"))


def top_customers_chart(stored_top: DataFrame, width: int = 20) -> DataFrame:
    return (stored_top.select("CustomerName", short_label("CustomerName", width).alias("label"),
                              "TotalProfit")
            .orderBy(F.desc("TotalProfit"), "CustomerName"))


def category_discount_chart(stored_discounts: DataFrame) -> DataFrame:
    pct = percent_text("AverageDiscount")
    return (stored_discounts.select("ProductLine", "AverageDiscount",
                                    pct.alias("discount_percent"),
                                    F.concat(pct, F.lit("%")).alias("tooltip"))
            .orderBy(F.desc("AverageDiscount"), "ProductLine"))


def high_value_orders_table(high_value: DataFrame) -> DataFrame:
    return (high_value.select("OrderNumber", "CustomerName", "Sales",
                              currency_label("Sales").alias("sales_label"))
            .orderBy(F.desc("Sales"), F.asc_nulls_last("OrderNumber"), "CustomerName"))


def _json_array(df: DataFrame, sort_keys, endpoint: str) -> DataFrame:
    """One row: endpoint, records, payload (a JSON array of row objects in order).

    Only used on bounded reports: the array is one HTTP response body.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    keyed = F.struct(*sort_keys, row.alias("__row"))
    ordered = F.transform(F.array_sort(F.collect_list(keyed)), lambda x: x["__row"])
    return df.agg(F.lit(endpoint).alias("endpoint"),
                  F.count(F.lit(1)).cast("long").alias("records"),
                  F.to_json(ordered, {"ignoreNullFields": "false"}).alias("payload"))


def endpoint_payloads(cards: DataFrame, monthly: DataFrame, stored_top: DataFrame,
                      stored_discounts: DataFrame, stored_profitable: DataFrame) -> DataFrame:
    """JSON bodies of the five bounded data endpoints."""
    kpis = cards.select(F.lit("/api/kpis").alias("endpoint"), F.lit(1).cast("long").alias("records"),
                        F.to_json(F.struct(*cards.columns),
                                  {"ignoreNullFields": "false"}).alias("payload"))
    parts = [
        kpis,
        _json_array(monthly, [F.col("SalesYear"), F.col("SalesMonth"), F.col("Country")],
                    "/api/monthly_sales"),
        _json_array(stored_top, [-F.col("TotalProfit"), F.col("CustomerName")],
                    "/api/top_customers"),
        _json_array(stored_discounts, [-F.col("AverageDiscount"), F.col("ProductLine")],
                    "/api/category_discounts"),
        _json_array(stored_profitable, [-F.col("TotalProfit"), F.col("ProductLine")],
                    "/api/profitable_categories"),
    ]
    return reduce(DataFrame.unionByName, parts)
