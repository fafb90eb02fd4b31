"""Each job against the DuckDB statement that states its result."""

import datetime
import decimal
import math
import os

import duckdb
import pytest

from conftest import data_dir
from orderlens import jobs
from orderlens.plans import cleaning as PC

CASES = {
    "null_tokens": (jobs.null_tokens_job, jobs.NULL_TOKENS_SQL),
    "null_counts": (jobs.null_counts, PC.NULL_COUNTS_SQL),
    "parse_order_date": (jobs.parse_order_date_job, PC.PARSE_ORDER_DATE_SQL),
    "calendar_parts": (jobs.calendar_parts_job, PC.CALENDAR_PARTS_SQL),
    "clean_order_lines": (jobs.clean_order_lines, PC.CLEAN_ORDER_LINES_SQL),
    "cast_and_rename": (jobs.cast_and_rename, PC.CAST_AND_RENAME_SQL),
    "fill_numeric": (jobs.fill_numeric, PC.FILL_NUMERIC_SQL),
    "dedup_order_lines": (jobs.dedup_order_lines, PC.DEDUP_ORDER_LINES_SQL),
    "filter_valid": (jobs.filter_valid, PC.FILTER_VALID_SQL),
    "derive_profit": (jobs.derive_profit, PC.DERIVE_PROFIT_SQL),
    "cleaning_audit": (jobs.cleaning_audit, PC.CLEANING_AUDIT_SQL),
    "invalid_order_lines": (jobs.invalid_order_lines, PC.INVALID_ORDER_LINES_SQL),
    "duplicate_order_lines": (jobs.duplicate_order_lines, PC.DUPLICATE_ORDER_LINES_SQL),
    "monthly_sales_by_region": (jobs.monthly_sales_by_region, jobs.MONTHLY_SALES_BY_REGION_SQL),
    "monthly_sales_text_keys": (jobs.monthly_sales_text_keys, jobs.MONTHLY_SALES_TEXT_KEYS_SQL),
    "category_wise_avg_discount": (jobs.category_wise_avg_discount,
                                   jobs.CATEGORY_WISE_AVG_DISCOUNT_SQL),
    "profitable_categories": (jobs.profitable_categories, jobs.PROFITABLE_CATEGORIES_SQL),
    "customers_high_discount": (jobs.customers_high_discount, jobs.CUSTOMERS_HIGH_DISCOUNT_SQL),
    "sales_above_threshold": (jobs.sales_above_threshold, jobs.SALES_ABOVE_THRESHOLD_SQL),
    "top_10_customers_by_profit": (jobs.top_10_customers_by_profit,
                                   jobs.TOP_10_CUSTOMERS_BY_PROFIT_SQL),
    "report_set": (jobs.report_set_job, jobs.REPORT_SET_SQL),
    "sql_reports": (jobs.sql_reports, jobs.REPORT_SET_SQL),
    "sink_parquet_flat": (jobs.sink_parquet_flat, jobs.SINK_PARQUET_FLAT_SQL),
    "kpi_cards": (jobs.kpi_cards, jobs.KPI_CARDS_SQL),
    "country_options": (jobs.country_options, jobs.COUNTRY_OPTIONS_SQL),
    "customer_labels": (jobs.customer_labels, jobs.CUSTOMER_LABELS_SQL),
    "currency_labels": (jobs.currency_labels, jobs.CURRENCY_LABELS_SQL),
    "category_discount_chart": (jobs.category_discount_chart, jobs.CATEGORY_DISCOUNT_CHART_SQL),
    "answer_monthly_sales_requests": (jobs.answer_monthly_sales_requests,
                                      jobs.ANSWER_MONTHLY_SALES_REQUESTS_SQL),
    "dashboard_request_answers": (jobs.dashboard_request_answers,
                                  jobs.DASHBOARD_REQUEST_ANSWERS_SQL),
    "feed_batch_audit": (jobs.feed_batch_audit, jobs.FEED_BATCH_AUDIT_SQL),
    "incremental_order_line_upsert": (jobs.incremental_order_line_upsert,
                                      jobs.INCREMENTAL_ORDER_LINE_UPSERT_SQL),
    "refresh_reports_after_merge": (jobs.refresh_reports_after_merge,
                                    jobs.REFRESH_REPORTS_AFTER_MERGE_SQL),
    "order_value_and_growth": (jobs.order_value_and_growth, jobs.ORDER_VALUE_AND_GROWTH_SQL),
    "report_changes_after_merge": (jobs.report_changes_after_merge,
                                   jobs.REPORT_CHANGES_AFTER_MERGE_SQL),
}
ORDERED = {"monthly_sales_by_region", "category_wise_avg_discount", "profitable_categories",
           "customers_high_discount", "top_10_customers_by_profit", "country_options"}


def value(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def normal(rows):
    return [tuple(value(v) for v in r) for r in rows]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def duck(request):
    folder = data_dir(request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck, name):
    folder, con = duck
    job, sql = CASES[name]
    got = normal(tuple(r) for r in job(spark, folder).collect())
    want = normal(con.execute(sql).fetchall())
    if name in ORDERED:
        assert got == want
    else:
        assert sorted(got, key=repr) == sorted(want, key=repr)
