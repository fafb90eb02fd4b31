"""Twelve hand-made order lines whose cleaned results are known exactly, in order."""

import datetime

import pytest
from conftest import raw_frame, raw_row
from orderlens.operators import dashboard as D
from orderlens.operators import reports as R
from orderlens.plans.cleaning import clean_order_lines, cleaning_audit


def g(on, line, code, date, qty, msrp, sales, pl, cust, country):
    return raw_row(ORDERNUMBER=on, ORDERLINENUMBER=line, PRODUCTCODE=code, ORDERDATE=date,
                   QUANTITYORDERED=qty, MSRP=msrp, SALES=sales, PRODUCTLINE=pl,
                   CUSTOMERNAME=cust, COUNTRY=country)


# made-up order lines with known outcomes: duplicates, invalid dates, quantities,
# MSRP and sales, a missing sales value and a missing order number
GOLDEN = [
    g(1, 1, "A", "1/6/2003 0:00", 10, 100, 800.0, "Cars", "Acme", "USA"),
    g(1, 1, "A", "1/6/2003 0:00", 10, 100, 700.0, "Cars", "Acme", "USA"),
    g(1, 2, "B", "1/6/2003 0:00", 50, 100, 5000.0, "Ships", "Acme", "USA"),
    g(2, 1, "A", "3/15/2003 13:45", 50, 100, 6000.0, "Cars", "Jouets et Modèles Réduits",
      "Côte d'Ivoire"),
    g(3, 1, "C", "2/29/2004 0:00", 5, 20, None, "Trains", None, None),
    g(4, 1, "A", "2/30/2003 0:00", 10, 100, 900.0, "Cars", "Acme", "USA"),
    g(5, 1, "A", "1/6/2003 0:00", 0, 100, 900.0, "Cars", "Acme", "USA"),
    g(6, 1, "A", "1/6/2003 0:00", 10, None, 900.0, "Cars", "Acme", "USA"),
    g(7, 1, "A", "1/6/2003 0:00", 10, 100, -1.0, "Cars", "Acme", "USA"),
    g(None, None, "B", "1/20/2003 0:00", 4, 50, 100.0, "Ships", "Bolt", "Albania"),
    g(8, 1, "A", "1/7/2003 0:00", 10, 100, 1000.0, "Cars", "Cog", "USA"),
    g(8, 1, "A", "junk", 10, 100, 9000.0, "Cars", "Cog", "USA"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return clean_order_lines(raw_frame(spark, GOLDEN)).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def close(actual, expected):
    assert len(actual) == len(expected)
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(y, float):
                assert x == pytest.approx(y, abs=1e-4)
            else:
                assert x == y


def test_audit(spark):
    assert rows(cleaning_audit(raw_frame(spark, GOLDEN))) == [(12, 2, 4, 6)]


def test_cleaned_lines(lines):
    got = {(r.OrderNumber, r.OrderLineNumber, r.ProductCode): r for r in lines.collect()}
    assert len(got) == 6
    assert got[(1, 1, "A")].DISCOUNT == pytest.approx(0.2)
    assert got[(1, 1, "A")].Profit == pytest.approx(192.0)
    assert got[(1, 2, "B")].Profit == pytest.approx(1500.0)
    assert got[(2, 1, "A")].DISCOUNT == 0.0 and got[(2, 1, "A")].Profit == pytest.approx(1800.0)
    nul = got[(3, 1, "C")]
    assert (nul.Sales, nul.DISCOUNT, nul.Profit, nul.CustomerName) == (0.0, 1.0, 0.0, "N/A")
    orphan = got[(None, 0, "B")]
    assert orphan.DISCOUNT == pytest.approx(0.5) and orphan.Profit == pytest.approx(15.0)
    assert got[(8, 1, "A")].Sales == 1000.0
    assert all(r.COMMISSION == 0.0 for r in got.values())


def test_monthly(lines):
    close(rows(R.monthly_sales_by_region(lines)),
          [(2003, 1, "USA", 6800.0), (2003, 1, "Albania", 100.0),
           (2003, 3, "Côte d'Ivoire", 6000.0), (2004, 2, "N/A", 0.0)])


def test_top_customers(lines):
    close(rows(R.top_customers_by_profit(lines)),
          [("Jouets et Modèles Réduits", 1800.0), ("Acme", 1692.0), ("Cog", 300.0),
           ("Bolt", 15.0), ("N/A", 0.0)])


def test_category_discount(lines):
    close(rows(R.category_wise_avg_discount(lines)),
          [("Trains", 1.0), ("Ships", 0.25), ("Cars", 0.0667)])


def test_above_threshold(lines):
    assert rows(R.sales_above_threshold(lines)) == [
        (2, datetime.date(2003, 3, 15), "Jouets et Modèles Réduits", "Cars", 6000.0)]


def test_profitable(lines):
    close(rows(R.profitable_categories(lines)), [("Cars", 2292.0), ("Ships", 1515.0)])


def test_high_discount(lines):
    close(rows(R.customers_high_discount(lines)), [("N/A", 1.0, 0.0), ("Bolt", 0.5, 100.0)])


def test_dashboard_views(lines):
    monthly = R.monthly_sales_by_region(lines)
    close(rows(D.monthly_sales_all_countries(monthly)),
          [(2003, 1, 6900.0), (2003, 3, 6000.0), (2004, 2, 0.0)])
    close(rows(D.kpi_total_sales(monthly)), [(12900.0,)])
    close(rows(D.kpi_total_profit(R.profitable_categories(lines))), [(3807.0,)])
    close(rows(D.kpi_avg_discount(R.category_wise_avg_discount(lines))), [(0.4389,)])
    assert rows(D.kpi_total_orders(lines)) == [(6, 4)]
    kpis = D.kpi_values(monthly, R.profitable_categories(lines),
                        R.category_wise_avg_discount(lines), lines)
    assert rows(D.kpi_cards(kpis)) == [("0.0M", "0.0M", "43.9%", "6")]
    assert rows(D.country_options(monthly)) == [
        ("Albania",), ("All Countries",), ("Côte d'Ivoire",), ("N/A",), ("USA",)]
    assert rows(D.monthly_sales_for_country(monthly, "usa")) == []
    close(rows(D.monthly_sales_for_country(monthly, "Côte d'Ivoire")), [(2003, 3, 6000.0)])


def test_ties_fix_top_k_membership(spark):
    # twelve made-up customers with equal profit: the first ten by name make the cut
    data = [raw_row(ORDERNUMBER=i, ORDERLINENUMBER=1, PRODUCTCODE="P", ORDERDATE="1/6/2003 0:00",
                    QUANTITYORDERED=1, MSRP=10, SALES=10.0, CUSTOMERNAME=f"C{i:02d}")
            for i in range(12)]
    top = rows(R.top_customers_by_profit(clean_order_lines(raw_frame(spark, data))))
    assert [r[0] for r in top] == [f"C{i:02d}" for i in range(10)]


def test_empty_input_gives_empty_reports(spark):
    lines = clean_order_lines(raw_frame(spark, []))
    assert rows(R.monthly_sales_by_region(lines)) == []
    assert rows(D.kpi_total_sales(R.monthly_sales_by_region(lines))) == [(None,)]
    assert rows(cleaning_audit(raw_frame(spark, []))) == [(0, 0, 0, 0)]
    assert rows(D.kpi_cards(D.kpi_values(R.monthly_sales_by_region(lines),
                                         R.profitable_categories(lines),
                                         R.category_wise_avg_discount(lines), lines))) == [
        ("N/A", "N/A", "N/A", "0")]
