"""Answer the dashboard's request log in batch from the stored reports.

Each request selects one slice of a small, bounded report. The slices are laid
out as one lookup table keyed by (kind, key) and joined to the requests with an
equi-join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.dashboard import monthly_sales_all_countries
from orderlens.schema import ALL_COUNTRIES, TOP_K

MONTHLY_ENDPOINT = "/api/monthly_sales"

# Kinds of monthly-sales request: no country, the all-countries sentinel, one country.
GRANULAR, ALL, ONE = 0, 1, 2


def request_selector(requests: DataFrame) -> DataFrame:
    """Add (kind, key): which slice of the monthly report a request asks for."""
    c = F.col("__country")
    kind = F.when(c.isNull(), F.lit(GRANULAR)).when(c == F.lit(ALL_COUNTRIES), F.lit(ALL)) \
        .otherwise(F.lit(ONE))
    key = F.when(kind == ONE, c).otherwise(F.lit(""))
    return requests.withColumns({"kind": kind, "key": key})


def monthly_answers(monthly: DataFrame) -> DataFrame:
    """Every (kind, key) slice of the monthly report with its rows."""
    cols = ["SalesYear", "SalesMonth", "Country", "TotalSales"]
    granular = monthly.select(F.lit(GRANULAR).alias("kind"), F.lit("").alias("key"), *cols)
    everywhere = monthly_sales_all_countries(monthly).select(
        F.lit(ALL).alias("kind"), F.lit("").alias("key"), "SalesYear", "SalesMonth",
        F.lit(ALL_COUNTRIES).alias("Country"), "TotalSales")
    per_country = monthly.select(F.lit(ONE).alias("kind"), F.col("Country").alias("key"), *cols)
    return reduce(DataFrame.unionByName, [granular, everywhere, per_country])


def answer_monthly_sales_requests(requests: DataFrame, monthly: DataFrame) -> DataFrame:
    """request_id with each row of the series its monthly-sales request returns.

    The slices go to the requests: they grow with months and countries, not with orders or requests. Most
    requests name no country, so dealt by slice they would nearly all be answered by one task.
    """
    reqs = request_selector(requests.where(F.col("endpoint") == MONTHLY_ENDPOINT)
                            .select("request_id", F.col("country").alias("__country")))
    return (reqs.join(F.broadcast(monthly_answers(monthly)), ["kind", "key"])
            .select("request_id", "SalesYear", "SalesMonth", "Country", "TotalSales"))


def dashboard_request_answers(requests: DataFrame, reports: dict[str, DataFrame],
                              k: int = TOP_K) -> DataFrame:
    """request_id, endpoint and the number of records each request returns.

    NULL for routes that return no records ('/', '/health').
    """
    monthly = reports["monthly_sales_by_region"]
    spark = monthly.sparkSession
    fixed = reduce(DataFrame.unionByName, [
        spark.range(1).select(F.lit("/api/kpis").alias("endpoint"),
                              F.lit(1).cast("long").alias("fixed_count")),
        reports["top_10_customers_by_profit"].limit(k).agg(
            F.lit("/api/top_customers").alias("endpoint"),
            F.count(F.lit(1)).cast("long").alias("fixed_count")),
        reports["category_wise_avg_discount"].agg(
            F.lit("/api/category_discounts").alias("endpoint"),
            F.count(F.lit(1)).cast("long").alias("fixed_count")),
        reports["profitable_categories"].agg(
            F.lit("/api/profitable_categories").alias("endpoint"),
            F.count(F.lit(1)).cast("long").alias("fixed_count")),
        reports["sales_above_threshold"].agg(
            F.lit("/api/high_value_orders").alias("endpoint"),
            F.count(F.lit(1)).cast("long").alias("fixed_count")),
    ])
    slice_counts = monthly_answers(monthly).groupBy("kind", "key").agg(
        F.count(F.lit(1)).cast("long").alias("monthly_count"))
    reqs = request_selector(requests.select("request_id", "endpoint",
                                            F.col("country").alias("__country")))
    joined = (reqs.join(F.broadcast(fixed), "endpoint", "left")
              .join(slice_counts, ["kind", "key"], "left"))
    count = (F.when(F.col("endpoint") == MONTHLY_ENDPOINT, F.coalesce("monthly_count", F.lit(0)))
             .otherwise(F.col("fixed_count")).cast("long"))
    return joined.select("request_id", "endpoint", count.alias("record_count"))
