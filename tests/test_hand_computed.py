"""Small made-up inputs with results worked out by hand."""

import datetime

from conftest import data_dir
from orderlens import cli, jobs
from orderlens.operators import dashboard as D
from orderlens.operators.growth import order_value_and_growth, report_changes
from orderlens.operators.reports import monthly_sales_text_keys
from orderlens.plans.report_set import summarise_reports
from orderlens.plans.report_store import ReportStore
from orderlens.streaming.feed_stream import read_feed_stream
from orderlens.streaming.watermarked import run_watermarked
from test_csv_lines import HEADER, data_line

ALL = "All Countries"


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_job_from_latin_1_files_to_stored_reports(spark, tmp_path):
    exports = tmp_path / "exports"
    exports.mkdir()
    ship = data_line()  # 955 of a list value of 1,000
    car = data_line(ORDERNUMBER="2", QUANTITYORDERED="100", SALES="6000", ORDERDATE="3/1/2021 0:00", PRODUCTLINE="Cars",
                    CUSTOMERNAME='"Café, Ltd"', COUNTRY="France")  # 6,000 of 10,000
    unpriced = data_line(ORDERNUMBER="3", MSRP="0")
    (exports / "a.csv").write_bytes("\r\n".join([HEADER, ship, unpriced, ""]).encode("latin-1"))
    (exports / "b.csv").write_bytes("\n".join([HEADER, car, "", ship]).encode("latin-1"))
    cli.main([str(exports), str(tmp_path / "store"), "--database", "by_hand"])
    stored = ReportStore(str(tmp_path / "store"), "by_hand").tables(spark)
    assert sorted(rows(summarise_reports(stored))) == [
        ("category_wise_avg_discount", 2, 0.445), ("customers_high_discount", 1, 0.4),
        ("monthly_sales_by_region", 2, 6955.0), ("profitable_categories", 2, 1353.61),
        ("sales_above_threshold", 1, 6000.0), ("top_10_customers_by_profit", 2, 1353.61)]
    assert rows(stored["sales_above_threshold"]) == [(2, datetime.date(2021, 3, 1), "Café, Ltd", "Cars", 6000.0)]


def test_order_value_and_growth(spark):
    day = datetime.date
    lines = spark.createDataFrame(
        [(1, day(2020, 1, 5), "France", 100.0), (2, day(2020, 12, 1), "France", 50.0), (3, day(2021, 1, 1), "France", 25.0),
         (3, day(2021, 1, 9), "France", 50.0), (None, day(2021, 1, 9), ALL, 25.0)],
        "OrderNumber int, OrderDate date, Country string, Sales double")
    assert sorted(rows(order_value_and_growth(lines))) == [
        (2020, 1, ALL, 100.0, 1, 100.0, None, None), (2020, 1, "France", 100.0, 1, 100.0, None, None),
        (2020, 12, ALL, 50.0, 1, 50.0, None, None), (2020, 12, "France", 50.0, 1, 50.0, None, None),
        (2021, 1, ALL, 100.0, 1, 100.0, 1.0, 0.0), (2021, 1, "France", 75.0, 1, 75.0, 0.5, -0.25)]


def test_report_changes(spark):
    january, february = datetime.date(2021, 1, 1), datetime.date(2021, 2, 1)
    schema = "OrderNumber int, OrderLineNumber int, ProductCode string, OrderDate date, Country string, Sales double"
    before = spark.createDataFrame([(1, 1, "a", january, "France", 10.0), (2, 1, "c", february, "France", 5.0)], schema)
    after = spark.createDataFrame([(1, 1, "a", january, "USA", 12.0), (None, 1, "b", january, "France", 7.0),
                                   (2, 1, "c", february, "France", 5.0)], schema)
    assert sorted(rows(report_changes(before, after))) == [
        (2021, 1, "France", 10.0, 7.0, -3.0, 7.0), (2021, 1, "USA", None, 12.0, 12.0, 0.0)]


def test_dashboard_tables_and_labels(spark):
    above = spark.createDataFrame([(None, "Zed", 7000.5), (4, "Acme", 7000.5), (2, "Bo", 12000.0)],
                                  "OrderNumber int, CustomerName string, Sales double")
    assert rows(D.high_value_orders_table(D.high_value_orders(above))) == [
        (2, "Bo", 12000.0, "$12,000.00"), (4, "Acme", 7000.5, "$7,000.50"), (None, "Zed", 7000.5, "$7,000.50")]
    profit = spark.createDataFrame([("Ships", 5.0), ("Cars", 9.0), ("Boats", 5.0)], "ProductLine string, TotalProfit double")
    assert rows(D.stored_profitable_categories(profit)) == [("Cars", 9.0), ("Boats", 5.0), ("Ships", 5.0)]
    top = spark.createDataFrame([("Acme", 5.0), ("Twenty-two characters!", 9.0)], "CustomerName string, TotalProfit double")
    assert rows(D.top_customers_chart(top)) == [
        ("Twenty-two characters!", "Twenty-two character...", 9.0), ("Acme", "Acme", 5.0)]
    monthly = spark.createDataFrame([(2021, 3, "USA", 5.0), (2020, 11, "USA", 4.0), (2021, 3, "Chad", 9.0)],
                                    "SalesYear int, SalesMonth int, Country string, TotalSales double")
    assert rows(D.monthly_series_labels(D.monthly_sales_all_countries(monthly))) == [("2020-11", 4.0), ("2021-03", 14.0)]
    assert rows(D.country_series_labels(monthly)) == [("Chad", "2021-03", 9.0), ("USA", "2020-11", 4.0), ("USA", "2021-03", 5.0)]
    assert rows(D.monthly_sales_head(monthly, 2)) == [(2020, 11, "USA", 4.0), (2021, 3, "Chad", 9.0)]


def test_an_order_from_the_future_does_not_end_earlier_months(spark, scratch):
    feed = jobs.feed(spark, data_dir("sf0.001"))
    dated = feed.where("SALES > 0 and QUANTITYORDERED > 0 and MSRP > 0").limit(1)
    future = dated.selectExpr("* except (ORDERDATE)", "'1/1/2205 0:00' as ORDERDATE").select(feed.columns)
    months = []
    for name, messages in (("plain", feed), ("future", feed.unionByName(future))):
        messages.coalesce(1).write.parquet(f"{scratch}/{name}")
        months.append(sorted(rows(run_watermarked(read_feed_stream(spark, f"{scratch}/{name}"), f"{scratch}/{name}_out",
                                                  f"{scratch}/{name}_checkpoint"))))
    assert months[0] == months[1] != []


def test_monthly_sales_with_text_keys(spark):
    day = datetime.date
    lines = spark.createDataFrame(
        [(day(2021, 3, 1), "USA", 10.004), (day(2021, 3, 31), "USA", 0.001), (day(2021, 3, 2), "Chad", 10.0), (day(2021, 3, 2), "Peru", 10.01),
         (day(2020, 12, 31), "usa", 7.0), (day(987, 1, 5), "N/A", 0.0)], "OrderDate date, Country string, Sales double")
    assert rows(monthly_sales_text_keys(lines)) == [
        ("0987", "01", "N/A", 0.0), ("2020", "12", "usa", 7.0), ("2021", "03", "Peru", 10.01), ("2021", "03", "USA", 10.01),
        ("2021", "03", "Chad", 10.0)]


def test_stored_discounts_with_ties_and_their_chart(spark):
    stored = spark.createDataFrame([("Ships", 0.1234), ("Cars", 0.5), ("Boats", 0.1234), ("N/A", 0.0)],
                                   "ProductLine string, AverageDiscount double")
    shown = D.stored_category_discounts(stored)
    assert rows(shown) == [("Cars", 0.5), ("Boats", 0.1234), ("Ships", 0.1234), ("N/A", 0.0)]
    assert [r[:2] for r in rows(D.category_discount_chart(shown))] == [r[:2] for r in rows(shown)]
