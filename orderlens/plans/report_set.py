"""The six named reports built from one cleaned table, and their run summary."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators import reports as R
from orderlens.schema import (
    MIN_DISCOUNT,
    MIN_PROFIT,
    REPORT_MEASURES,
    REPORT_NAMES,
    SALES_THRESHOLD,
    TOP_K,
)

# Cleaned columns that the reports read; projecting to them before caching keeps
# the shared copy to a third of the cleaned width.
REPORT_INPUT_COLUMNS = ("OrderNumber", "OrderDate", "ProductLine", "Sales", "CustomerName",
                        "Country", "DISCOUNT", "Profit")


def build_reports(lines: DataFrame, threshold: float = SALES_THRESHOLD, k: int = TOP_K,
                  min_discount: float = MIN_DISCOUNT, min_profit: float = MIN_PROFIT,
                  ordered: bool = True) -> dict[str, DataFrame]:
    """The six reports, keyed by their names, as lazy plans over ``lines``.

    ``ordered=False`` leaves out the report sort where rows are stored or
    summarised; the top-k report is always a top-k.
    """
    return {
        "monthly_sales_by_region": R.monthly_sales_by_region(lines, ordered),
        "top_10_customers_by_profit": R.top_customers_by_profit(lines, k),
        "category_wise_avg_discount": R.category_wise_avg_discount(lines, ordered),
        "sales_above_threshold": R.sales_above_threshold(lines, threshold, ordered),
        "profitable_categories": R.profitable_categories(lines, min_profit, ordered),
        "customers_high_discount": R.customers_high_discount(lines, min_discount, ordered),
    }


def summarise_report(name: str, df: DataFrame) -> DataFrame:
    """One row: report_name, row_count, and the exact sum of its measure to 4 places."""
    measure = REPORT_MEASURES[name]
    total = F.round(F.sum(F.col(measure).cast("decimal(28,8)")), 4).cast("double")
    return df.agg(F.lit(name).alias("report_name"),
                  F.count(F.lit(1)).cast("long").alias("row_count"),
                  F.coalesce(total, F.lit(0.0)).alias("measure_total"))


def summarise_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """One row per report, in the standard report order, as one Spark plan."""
    parts = [summarise_report(n, reports[n]) for n in REPORT_NAMES if n in reports]
    return reduce(DataFrame.unionByName, parts)


def report_set(lines: DataFrame, **params) -> DataFrame:
    """Build the six reports from one cleaned table and summarise each.

    The six branches share the cleaned input: in a single plan Spark reuses the
    deduplication exchange instead of cleaning six times.
    """
    return summarise_reports(build_reports(lines, ordered=False, **params))
