"""Thresholds, subtotals, price changes, forecasts, baskets and lapses against small made-up rows and plain Python."""

import datetime
import itertools
import random
from collections import defaultdict

import pytest

from conftest import data_dir
from orderlens import jobs
from orderlens.operators import comparisons as C
from orderlens.operators.baskets import products_bought_together
from orderlens.operators.forecast import sales_forecast

LINES = ("OrderNumber int, OrderLineNumber int, ProductCode string, OrderDate date, CustomerName string, Country string, ProductLine string, "
         "Sales double, QuantityOrdered int, DISCOUNT double, Profit double")


def day(n):
    return datetime.date(2021, 1, 1) + datetime.timedelta(n)


def line(order=1, number=1, product="p", on=0, customer="Ann", country="France", kind="Ships", sales=10.0, quantity=1, discount=0.0, profit=1.0):
    return order, number, product, day(on), customer, country, kind, sales, quantity, discount, profit


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_thresholds_follow_each_product_line(spark):
    made = [line(i, kind="Ships", sales=float(i)) for i in range(1, 101)] + [line(i, kind="Cars", sales=5.0) for i in range(50)]
    made += [line(1, kind="Planes", sales=7.0)]
    got = C.high_value_by_product_line(spark.createDataFrame(made, LINES)).collect()
    assert sorted(r["Sales"] for r in got) == [96.0, 97.0, 98.0, 99.0, 100.0]
    assert {(r["ProductLine"], r["Threshold"]) for r in got} == {("Ships", 95.0)}


def test_threshold_places_on_the_small_tables(spark):
    sales = defaultdict(list)
    for kind, value in jobs.lines(spark, data_dir("sf0.01")).select("ProductLine", "Sales").collect():
        sales[kind].append(value)
    got = jobs.high_value_by_product_line(spark, data_dir("sf0.01")).groupBy("ProductLine", "Threshold").count().collect()
    assert len(got) == len({r["ProductLine"] for r in got}) > 1
    for kind, threshold, n in got:
        ordered, allowed = sorted(sales[kind]), max(1, len(sales[kind]) / 1000)
        first, last = ordered.index(threshold) + 1, len(ordered) - ordered[::-1].index(threshold)
        assert first - allowed <= 0.95 * len(ordered) <= last + allowed
        assert n == sum(v > threshold for v in ordered)


def test_cube_counts_an_order_once_in_each_subtotal(spark):
    draw = random.Random(2)
    made = [line(draw.choice([None, 1, 2, 3]), i, on=draw.choice([0, 3, 40, 400]), country=draw.choice(["France", "N/A"]),
                 kind=draw.choice(["Ships", "Cars"]), sales=draw.choice([0.125, 3.0]), discount=draw.random(), profit=1.005) for i in range(60)]
    expected = []
    for chosen in itertools.product((True, False), repeat=3):
        groups = defaultdict(list)
        for m in made:
            month, country, kind = ((m[3].year, m[3].month) if chosen[0] else (None, None)), m[5] if chosen[1] else None, m[6] if chosen[2] else None
            groups[*month, country, kind].append(m)
        expected += [(*key, len(g), len({m[0] for m in g} - {None}), pytest.approx(sum(m[7] for m in g), abs=0.0051),
                      pytest.approx(sum(m[9] for m in g) / len(g))) for key, g in groups.items()]
    got = C.sales_cube(spark.createDataFrame(made, LINES)).select(
        "SalesYear", "SalesMonth", "Country", "ProductLine", "OrderLines", "Orders", "TotalSales", "AverageDiscount")
    assert sorted((tuple(r) for r in got.collect()), key=lambda r: repr(r[:4])) == sorted(expected, key=lambda r: repr(r[:4]))
    assert C.sales_cube(spark.createDataFrame([], LINES)).isEmpty()


def test_prices_are_compared_with_the_last_earlier_purchase(spark):
    made = [line(on=0, sales=10.0, quantity=2), line(on=0, sales=20.0, quantity=4), line(on=9, sales=12.0, quantity=2), line(on=400, sales=3.0),
            line(on=5, customer="Bob", sales=1.0), line(on=4, sales=0.0), line(on=4, product="N/A"), line(on=4, customer="N/A")]
    assert rows(C.customer_price_changes(spark.createDataFrame(made, LINES))) == [
        ("Ann", "p", day(0), 5.0, None, None, None), ("Ann", "p", day(9), 6.0, day(0), 5.0, 1.2), ("Ann", "p", day(400), 3.0, day(9), 6.0, 0.5),
        ("Bob", "p", day(5), 1.0, None, None, None)]


def test_forecast_of_regular_new_and_ended_series(spark):
    season = [10.0 * m for m in range(1, 13)]
    monthly = [(2019 + i // 12, i % 12 + 1, "Steady", season[i % 12]) for i in range(36)]
    monthly += [(2021, 12, "New", 5.0), (2019, 1, "Ended", 1200.0)]
    got = defaultdict(list)
    for r in sorted(sales_forecast(spark.createDataFrame(monthly, "SalesYear int, SalesMonth int, Country string, TotalSales double")).collect()):
        got[r["Country"]].append((r["SalesYear"], r["SalesMonth"], r["ForecastSales"], r["MeanError"]))
    assert got["Steady"] == [(2022, m, season[m - 1], 0.0) for m in range(1, 13)]
    assert set(got) == {"Steady", "Ended", "All Countries"} and len(got["All Countries"]) == 12
    # by hand: level 100, season 1100 and eleven times -100; the first error is -1200
    level, seasons, errors = 100.0, [1100.0] + [-100.0] * 11, []
    for t in range(24):
        errors.append(0.0 - level - seasons[t])
        level += 0.1 * errors[-1]
        seasons.append(0.3 * (0.0 - level) + 0.7 * seasons[t])
    assert [f for _, _, f, _ in got["Ended"]] == pytest.approx([max(0.0, level + s) for s in seasons[-12:]], abs=0.0051)
    assert got["Ended"][0][3] == pytest.approx(sum(map(abs, errors)) / 24, abs=0.0051)


def test_products_bought_together_against_all_subsets(spark):
    draw = random.Random(4)
    baskets = {order: set(draw.sample("abcdef", draw.randrange(1, 6))) for order in range(40)}
    made = [line(order, i, product) for order, products in baskets.items() for i, product in enumerate([*products, "N/A", min(products)])]
    made += [line(None, product="a"), line(99, product="N/A")]
    held = {s: sum(set(s) <= b for b in baskets.values()) for k in range(1, 7) for s in itertools.combinations("abcdef", k)}
    expected = []
    for items, n in held.items():
        for also in items if len(items) > 1 and n >= 4 else ():
            others = tuple(i for i in items if i != also)
            confidence = n / held[others]
            expected.append((others, also, n, pytest.approx(confidence), pytest.approx(confidence / (held[also,] / 40))))
    got = [(tuple(r[0]), *r[1:]) for r in products_bought_together(spark.createDataFrame(made, LINES), min_share=0.1).collect()]
    assert sorted(got, key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2]) and len(got) > 20
    assert products_bought_together(spark.createDataFrame([], LINES)).isEmpty()


def test_lapses_end_with_a_return_or_today(spark):
    made = [line(on=n, customer=c) for c, days in {"Ann": [0, 180, 361], "Bob": [0, 200], "N/A": [0], "Cy": [219]}.items() for n in days]
    lines = spark.createDataFrame(made + made[:1], LINES)
    assert rows(C.lapsed_customers(lines, day(400))) == [("Ann", day(180), day(361)), ("Bob", day(0), day(200)), ("Bob", day(200), None),
                                                         ("Cy", day(219), None)]
    assert rows(C.lapsed_customers(lines.limit(0), None)) == []
