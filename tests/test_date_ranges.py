"""Figures of date ranges from stored parts against the reports over the lines of each range."""

from collections import defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from statistics import mean

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.functions.money import exact
from orderlens.plans.date_ranges import date_range_kpis, store_range_figures

RANGES = [(1, date(2019, 1, 1), date(2025, 12, 31)), (2, date(2021, 3, 5), date(2021, 3, 20)), (3, date(2020, 1, 15), date(2020, 2, 29)),
          (4, date(2022, 2, 1), date(2022, 4, 30)), (5, date(2018, 5, 5), date(2019, 11, 2)), (6, date(2030, 1, 1), date(2031, 1, 1)),
          (7, date(2021, 3, 5), date(2021, 3, 20)), (8, date(2021, 6, 2), date(2021, 6, 1)), (9, date(2023, 12, 24), date(2023, 12, 24))]


def cents(amount):
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_ranges_equal_the_reports_over_their_lines(spark, scratch):
    lines = jobs.lines(spark, data_dir("sf0.001")).cache()
    store_range_figures(lines, f"{scratch}/parts")
    rows = lines.select("OrderDate", "Country", "ProductLine", exact("Sales").alias("sales"), exact("Profit").alias("profit"),
                        F.col("DISCOUNT").alias("discount"), "OrderNumber", "CustomerName").collect()
    lines.unpersist()
    got = {r["request_id"]: r for r in date_range_kpis(
        spark.createDataFrame(RANGES, "request_id long, first_day date, last_day date"), f"{scratch}/parts").collect()}
    assert len(got) == len(RANGES)
    for request, first, last in RANGES:
        inside, row = [r for r in rows if first <= r["OrderDate"] <= last], got[request]
        assert row["order_lines"] == len(inside)
        assert row["distinct_orders"] == len({r["OrderNumber"] for r in inside} - {None})
        assert row["customers"] == len({r["CustomerName"] for r in inside})
        sales, profit, discounts = defaultdict(Decimal), defaultdict(Decimal), defaultdict(list)
        for r in inside:
            sales[r["OrderDate"].replace(day=1), r["Country"]] += r["sales"]
            profit[r["ProductLine"]] += r["profit"]
            discounts[r["ProductLine"]].append(r["discount"])
        gains = [cents(p) for p in profit.values() if p > 0]
        assert row["total_sales"] == (float(sum(map(cents, sales.values()))) if sales else None)
        assert row["total_profit"] == (float(sum(gains)) if gains else None)
        assert row["avg_discount"] == (pytest.approx(mean(map(mean, discounts.values()))) if discounts else None)


def test_keys_active_on_several_days_count_once(spark, scratch):
    start = date(2021, 1, 30)
    rows = [(start + timedelta(days=d), "USA", "Ships", 1.005, -1.0, 0.1, order, customer)
            for d, order, customer in [(0, 1, "a"), (1, 1, "b"), (1, 2, "a"), (2, None, "a"), (9, 1, "c"), (9, 1, "c")]]
    lines = spark.createDataFrame(rows, "OrderDate date, Country string, ProductLine string, Sales double, Profit double, DISCOUNT double, OrderNumber int, CustomerName string")
    store_range_figures(lines, f"{scratch}/parts")
    ranges = [(10 * a + b, start + timedelta(days=a), start + timedelta(days=b)) for a in range(10) for b in range(a, 10)]
    for r in date_range_kpis(spark.createDataFrame(ranges, "request_id long, first_day date, last_day date"), f"{scratch}/parts").collect():
        inside = [row for row in rows if r["first_day"] <= row[0] <= r["last_day"]]
        assert r["order_lines"] == len(inside) and r["total_profit"] is None
        assert r["distinct_orders"] == len({row[6] for row in inside} - {None}) and r["customers"] == len({row[7] for row in inside})
