"""JSON exports, endpoint payloads, approximate counts and column profiling."""

import json

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, raw_frame, raw_row
from orderlens import jobs
from orderlens.operators import cleaning as CL
from orderlens.operators import reports as R
from orderlens.schema import RAW_SCHEMA


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def test_json_records_round_trip(spark, small):
    above = R.sales_above_threshold(jobs.lines(spark, small))
    written = [json.loads(r.json) for r in jobs.json_records(spark, small).collect()]
    expected = [{k: (v.isoformat() if hasattr(v, "isoformat") else v)
                 for k, v in r.asDict().items()} for r in above.collect()]
    assert (sorted(json.dumps(d, sort_keys=True) for d in written)
            == sorted(json.dumps(d, sort_keys=True) for d in expected))


def test_export_counts_match_reports(spark, small):
    exported = jobs.export_reports_json(spark, small)
    counts = {r.report_name: r["count"] for r in exported.groupBy("report_name").count().collect()}
    built = jobs.reports(spark, small)
    assert counts["monthly_sales_head"] == min(50, built["monthly_sales_by_region"].count())
    for name in ("top_10_customers_by_profit", "category_wise_avg_discount",
                 "profitable_categories"):
        assert counts.get(name, 0) == built[name].count()


def test_endpoint_payloads_are_ordered_arrays(spark, small):
    payloads = {r.endpoint: r for r in jobs.endpoint_payloads(spark, small).collect()}
    assert set(payloads) == {"/api/kpis", "/api/monthly_sales", "/api/top_customers",
                             "/api/category_discounts", "/api/profitable_categories"}
    kpis = json.loads(payloads["/api/kpis"].payload)
    assert set(kpis) == {"totalSales", "totalProfit", "avgDiscount", "totalOrders"}
    top = json.loads(payloads["/api/top_customers"].payload)
    stored = [r.asDict() for r in jobs.stored_top_customers(spark, small).collect()]
    assert top == stored and payloads["/api/top_customers"].records == len(stored)
    monthly = json.loads(payloads["/api/monthly_sales"].payload)
    granular = [r.asDict() for r in jobs.monthly_sales_granular(spark, small).collect()]
    assert monthly == granular


def test_approx_distinct_orders_within_bound(spark, small):
    exact = jobs.kpi_total_orders(spark, small).first().distinct_orders
    approx = jobs.approx_distinct_orders(spark, small).first().distinct_orders
    assert abs(approx - exact) <= 0.05 * exact


def test_drop_all_null_columns(spark):
    rows = [raw_row(ADDRESSLINE2=None, SALES=float("nan"), STATE=""),
            raw_row(ADDRESSLINE2=None, STATE=None)]
    out = CL.drop_all_null_columns(raw_frame(spark, rows))
    assert "ADDRESSLINE2" not in out.columns and "SALES" in out.columns
    assert "STATE" in out.columns and out.count() == 2
    empty = spark.createDataFrame([], RAW_SCHEMA)
    assert CL.drop_all_null_columns(empty).columns == empty.columns


def test_null_counts_treat_nan_as_value(spark):
    rows = [raw_row(SALES=float("nan"), COUNTRY=None), raw_row(SALES=None, COUNTRY="NA")]
    counts = {r.column_name: (r.null_count, r.row_count)
              for r in CL.null_counts(raw_frame(spark, rows)).collect()}
    assert counts["SALES"] == (1, 2) and counts["COUNTRY"] == (1, 2)
    assert counts["ORDERNUMBER"] == (0, 2) and len(counts) == 25


def test_cast_and_rename_column_rules(spark):
    raw = raw_frame(spark, [raw_row()]).drop("PHONE").withColumn("EXTRA", F.lit(1))
    out = CL.cast_and_rename(raw)
    assert "EXTRA" not in out.columns and out.first().Phone is None
    with pytest.raises(ValueError, match="MSRP"):
        CL.cast_and_rename(raw.drop("MSRP"))


def test_kpi_cards_from_stored_reports(spark, small):
    (cards,) = jobs.kpi_cards(spark, small).collect()
    assert cards.totalSales.endswith("M") and cards.avgDiscount.endswith("%")
    lines = jobs.lines(spark, small).count()
    assert cards.totalOrders == f"{lines:,}"


def test_parsed_dates_can_be_stored(spark, small, scratch):
    parsed = jobs.parse_order_date_job(spark, small)
    parsed.write.mode("overwrite").parquet(scratch)
    stored = parsed.sparkSession.read.parquet(scratch)
    assert stored.columns == ["ORDERDATE", "OrderDate"]
    assert sorted(stored.collect(), key=repr) == sorted(parsed.collect(), key=repr)
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
