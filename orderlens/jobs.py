"""Ready-to-run jobs: each takes a SparkSession and a data folder and returns a DataFrame.

The data folder holds one ``<table>.parquet`` per table (``order_lines_raw``,
``order_line_feed``, ``order_csv_lines``, ``dashboard_requests``). Jobs that
store results write inside ``spark.checkpoint.dir`` and return what they stored, read
back: the six reports in one place, each run replacing them, anything else in a fresh folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dates import calendar_parts, parse_order_date
from orderlens.operators import baskets as B
from orderlens.operators import cleaning as CL
from orderlens.operators import comparisons as C
from orderlens.operators import dashboard as D
from orderlens.operators import feed as FD
from orderlens.operators import forecast as FC
from orderlens.operators import growth as G
from orderlens.operators import measures as M
from orderlens.operators import reports as R
from orderlens.operators import requests as RQ
from orderlens.plans import cleaning as PC
from orderlens.plans.batch import publish_reports, round_trip, shared_lines
from orderlens.plans.batch import sales_report_batch as run_sales_report_batch
from orderlens.plans.line_history import LineHistory
from orderlens.plans.report_store import ReportStore
from orderlens.plans.report_set import REPORT_INPUT_COLUMNS, build_reports, report_set, summarise_reports
from orderlens.plans.sql_reports import JOB_VIEW, sql_report_set
from orderlens.schema import NULL_TOKENS, RAW_COLUMNS
from orderlens.sinks import writers as W
from orderlens.sources.csv_lines import malformed_csv_lines, scan_csv_lines
from orderlens.sources.null_tokens import null_tokens
from orderlens.sources.reports import scan_report
from orderlens.sources.tables import CSV_LINES_SCHEMA, read_table, table_path
from orderlens.streaming import feed_stream as ST
from orderlens.streaming.export_stream import run_export_stream
from orderlens.streaming.feed_stream import read_feed_stream, run_feed_stream
from orderlens.streaming.watermarked import run_watermarked
from orderlens.workspace import case_sensitive, run_folder, work_root

EXAMPLE_COUNTRY = "Côte d'Ivoire"
RESUME_AFTER_BATCH = 1000


# --- inputs ----------------------------------------------------------------

def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines_raw")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_line_feed")


def typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return PC.typed_order_lines(raw_lines(spark, data_dir))


def deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.dedup_order_lines(typed_lines(spark, data_dir))


def valid_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    return PC.valid_order_lines(typed_lines(spark, data_dir))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return PC.clean_order_lines(raw_lines(spark, data_dir))


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned columns that reports read."""
    return PC.clean_columns(raw_lines(spark, data_dir), REPORT_INPUT_COLUMNS)


def reports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return build_reports(lines(spark, data_dir))


def monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_sales_by_region(lines(spark, data_dir))


def report_store(spark: SparkSession) -> ReportStore:
    """Where the jobs keep the six reports, each run replacing those before."""
    return ReportStore(f"{work_root(spark)}/orderlens/reports")


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# --- sources ---------------------------------------------------------------

def csv_scan_typed(spark, data_dir):
    return scan_csv_lines(read_table(spark, data_dir, "order_csv_lines"))


def null_tokens_job(spark, data_dir):
    return null_tokens(raw_lines(spark, data_dir))


def csv_malformed_lines(spark, data_dir):
    bad = malformed_csv_lines(read_table(spark, data_dir, "order_csv_lines"))
    return _written(bad, f"{run_folder(spark, 'csv_malformed_lines')}/quarantine")


# --- cleaning --------------------------------------------------------------

def null_counts(spark, data_dir):
    return CL.null_counts(raw_lines(spark, data_dir))


def drop_all_null_columns(spark, data_dir):
    return CL.drop_all_null_columns(raw_lines(spark, data_dir))


def parse_order_date_job(spark, data_dir):
    """The two columns differ only in case, so the result belongs to a session that can tell them apart and store them."""
    return (raw_lines(case_sensitive(spark), data_dir).select("ORDERDATE").distinct()
            .select("ORDERDATE", parse_order_date("ORDERDATE").alias("OrderDate")))


def calendar_parts_job(spark, data_dir):
    year, month = calendar_parts("OrderDate")
    return (lines(spark, data_dir).select("OrderDate").distinct()
            .select("OrderDate", year.alias("SalesYear"), month.alias("SalesMonth")))


def clean_order_lines(spark, data_dir):
    return lines(spark, data_dir)


def cast_and_rename(spark, data_dir):
    return CL.cast_and_rename(raw_lines(spark, data_dir))


def fill_numeric(spark, data_dir):
    return CL.fill_numeric(CL.cast_and_rename(raw_lines(spark, data_dir)))


def fill_string(spark, data_dir):
    return typed_lines(spark, data_dir)


def dedup_order_lines(spark, data_dir):
    return deduplicated(spark, data_dir)


def filter_valid(spark, data_dir):
    return CL.filter_valid(typed_lines(spark, data_dir))


def derive_discount(spark, data_dir):
    return M.derive_discount(valid_deduplicated(spark, data_dir))


def default_commission(spark, data_dir):
    return M.default_commission(valid_deduplicated(spark, data_dir))


def derive_profit(spark, data_dir):
    return M.derive_profit(M.derive_discount(valid_deduplicated(spark, data_dir)))


def cleaning_audit(spark, data_dir):
    audit = PC.cleaning_audit(raw_lines(spark, data_dir))
    return _written(audit, f"{run_folder(spark, 'cleaning_audit')}/audit")


def invalid_order_lines(spark, data_dir):
    bad = CL.invalid_order_lines(deduplicated(spark, data_dir))
    return _written(bad, f"{run_folder(spark, 'invalid_order_lines')}/quarantine")


def duplicate_order_lines(spark, data_dir):
    dup = CL.duplicate_order_lines(typed_lines(spark, data_dir))
    return _written(dup, f"{run_folder(spark, 'duplicate_order_lines')}/quarantine")


# --- reports ---------------------------------------------------------------

def monthly_sales_by_region(spark, data_dir):
    return monthly(spark, data_dir)


def monthly_sales_text_keys(spark, data_dir):
    return R.monthly_sales_text_keys(lines(spark, data_dir))


def category_wise_avg_discount(spark, data_dir):
    return R.category_wise_avg_discount(lines(spark, data_dir))


def profitable_categories(spark, data_dir):
    return R.profitable_categories(lines(spark, data_dir))


def customers_high_discount(spark, data_dir):
    return R.customers_high_discount(lines(spark, data_dir))


def sales_above_threshold(spark, data_dir):
    return R.sales_above_threshold(lines(spark, data_dir))


def top_10_customers_by_profit(spark, data_dir):
    return R.top_customers_by_profit(lines(spark, data_dir))


def _report_input(spark, data_dir, job) -> DataFrame:
    """The cleaned columns that reports read, cleaned once and stored for all of them."""
    return _written(report_lines(spark, data_dir), f"{run_folder(spark, job)}/lines")


def report_set_job(spark, data_dir):
    return report_set(_report_input(spark, data_dir, "report_set"))


def sql_reports(spark, data_dir):
    return sql_report_set(spark, _report_input(spark, data_dir, "sql_reports"), view=JOB_VIEW)


def order_value_and_growth(spark, data_dir):
    return G.order_value_and_growth(_report_input(spark, data_dir, "order_value_and_growth"))


def high_value_by_product_line(spark, data_dir):
    cleaned = lines(spark, data_dir).select(*C.HIGH_VALUE_COLUMNS)
    return C.high_value_by_product_line(_written(cleaned, f"{run_folder(spark, 'high_value_by_product_line')}/lines"))


def sales_cube(spark, data_dir):
    return C.sales_cube(lines(spark, data_dir))


def customer_price_changes(spark, data_dir):
    return C.customer_price_changes(PC.clean_columns(raw_lines(spark, data_dir), C.PURCHASE_COLUMNS))


def sales_forecast(spark, data_dir):
    return FC.sales_forecast(_written(monthly(spark, data_dir), f"{run_folder(spark, 'sales_forecast')}/monthly"))


def products_bought_together(spark, data_dir):
    return B.products_bought_together(lines(spark, data_dir))


# --- storing ---------------------------------------------------------------

def sales_report_batch(spark, data_dir):
    exported = scan_csv_lines(read_table(spark, data_dir, "order_csv_lines"))
    return run_sales_report_batch(exported.drop("file_name", "line_number"), report_store(spark))


def sink_tables(spark, data_dir):
    return publish_reports(report_lines(spark, data_dir), report_store(spark))


def report_round_trip_tables(spark, data_dir):
    return round_trip(report_lines(spark, data_dir), report_store(spark))


def scan_report_job(spark, data_dir):
    base = f"{run_folder(spark, 'scan_report')}/reports"
    W.write_parquet_by_period(R.monthly_sales_by_region(lines(spark, data_dir), ordered=False),
                              f"{base}/monthly_sales_by_region")
    return scan_report(spark, base, "monthly_sales_by_region")


def sink_parquet_by_date(spark, data_dir):
    base = f"{run_folder(spark, 'sink_parquet_by_date')}/reports"
    W.write_parquet_by_date(R.sales_above_threshold(lines(spark, data_dir), ordered=False),
                            f"{base}/sales_above_threshold")
    return scan_report(spark, base, "sales_above_threshold", with_partitions=True)


def sink_parquet_by_period(spark, data_dir):
    base = f"{run_folder(spark, 'sink_parquet_by_period')}/reports"
    W.write_parquet_by_period(R.monthly_sales_by_region(lines(spark, data_dir), ordered=False),
                              f"{base}/monthly_sales_by_region")
    return scan_report(spark, base, "monthly_sales_by_region")


FLAT_REPORTS = ("top_10_customers_by_profit", "category_wise_avg_discount",
                "profitable_categories", "customers_high_discount")


def sink_parquet_flat(spark, data_dir):
    base = f"{run_folder(spark, 'sink_parquet_flat')}/reports"
    with shared_lines(report_lines(spark, data_dir)) as shared:
        built = build_reports(shared, ordered=False)
        for name in FLAT_REPORTS:
            W.write_parquet_flat(built[name], f"{base}/{name}")
    return summarise_reports({n: scan_report(spark, base, n) for n in FLAT_REPORTS})


def json_records(spark, data_dir):
    above = R.sales_above_threshold(lines(spark, data_dir))
    path = f"{run_folder(spark, 'json_records')}/sales_above_threshold"
    W.write_json_lines(above, path)
    return spark.read.text(path).select(F.col("value").alias("json"))


EXPORTED = ("monthly_sales_head", "top_10_customers_by_profit", "category_wise_avg_discount",
            "profitable_categories")


def export_reports_json(spark, data_dir):
    base = run_folder(spark, "export_reports_json")
    with shared_lines(report_lines(spark, data_dir)) as shared:
        built = build_reports(shared)
        built["monthly_sales_head"] = D.monthly_sales_head(built["monthly_sales_by_region"])
        for name in EXPORTED:
            W.write_json_lines(built[name], f"{base}/{name}")
    parts = []
    for name in EXPORTED:
        parts.append(spark.read.text(f"{base}/{name}")
                     .select(F.lit(name).alias("report_name"), F.col("value").alias("json")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- dashboard views -------------------------------------------------------

def monthly_sales_for_country(spark, data_dir):
    return D.monthly_sales_for_country(monthly(spark, data_dir), EXAMPLE_COUNTRY)


def monthly_sales_all_countries(spark, data_dir):
    return D.monthly_sales_all_countries(monthly(spark, data_dir))


def monthly_sales_granular(spark, data_dir):
    return D.monthly_sales_granular(monthly(spark, data_dir))


def kpi_total_sales(spark, data_dir):
    return D.kpi_total_sales(monthly(spark, data_dir))


def kpi_total_profit(spark, data_dir):
    return D.kpi_total_profit(R.profitable_categories(lines(spark, data_dir)))


def kpi_avg_discount(spark, data_dir):
    return D.kpi_avg_discount(R.category_wise_avg_discount(lines(spark, data_dir)))


def kpi_total_orders(spark, data_dir):
    return D.kpi_total_orders(lines(spark, data_dir))


def approx_distinct_orders(spark, data_dir):
    return D.approx_distinct_orders(lines(spark, data_dir))


def _kpis(cleaned: DataFrame) -> DataFrame:
    built = build_reports(cleaned)
    return D.kpi_values(built["monthly_sales_by_region"], built["profitable_categories"],
                        built["category_wise_avg_discount"], cleaned)


def kpi_cards(spark, data_dir):
    return D.kpi_cards(_kpis(_report_input(spark, data_dir, "kpi_cards")))


def high_value_orders(spark, data_dir):
    return D.high_value_orders(R.sales_above_threshold(lines(spark, data_dir)))


def stored_top_customers(spark, data_dir):
    return D.stored_top_customers(R.top_customers_by_profit(lines(spark, data_dir)))


def stored_category_discounts(spark, data_dir):
    return D.stored_category_discounts(R.category_wise_avg_discount(lines(spark, data_dir)))


def stored_profitable_categories(spark, data_dir):
    return D.stored_profitable_categories(R.profitable_categories(lines(spark, data_dir)))


def monthly_sales_head(spark, data_dir):
    return D.monthly_sales_head(monthly(spark, data_dir))


def country_options(spark, data_dir):
    return D.country_options(monthly(spark, data_dir))


def monthly_series_labels(spark, data_dir):
    return D.monthly_series_labels(D.monthly_sales_all_countries(monthly(spark, data_dir)))


def customer_labels(spark, data_dir):
    return D.customer_labels(lines(spark, data_dir))


def discount_percent(spark, data_dir):
    return D.discount_percent(R.category_wise_avg_discount(lines(spark, data_dir)))


def currency_labels(spark, data_dir):
    return D.currency_labels(R.sales_above_threshold(lines(spark, data_dir)))


def top_customers_chart(spark, data_dir):
    return D.top_customers_chart(D.stored_top_customers(
        R.top_customers_by_profit(lines(spark, data_dir))))


def category_discount_chart(spark, data_dir):
    return D.category_discount_chart(D.stored_category_discounts(
        R.category_wise_avg_discount(lines(spark, data_dir))))


def high_value_orders_table(spark, data_dir):
    return D.high_value_orders_table(D.high_value_orders(
        R.sales_above_threshold(lines(spark, data_dir))))


def country_series_labels(spark, data_dir):
    return D.country_series_labels(monthly(spark, data_dir))


def endpoint_payloads(spark, data_dir):
    cleaned = _report_input(spark, data_dir, "endpoint_payloads")
    built = build_reports(cleaned)
    cards = D.kpi_cards(_kpis(cleaned))
    return D.endpoint_payloads(
        cards, built["monthly_sales_by_region"],
        D.stored_top_customers(built["top_10_customers_by_profit"]),
        D.stored_category_discounts(built["category_wise_avg_discount"]),
        D.stored_profitable_categories(built["profitable_categories"]))


def answer_monthly_sales_requests(spark, data_dir):
    base = f"{run_folder(spark, 'answer_monthly_sales_requests')}/reports"
    W.write_parquet_by_period(R.monthly_sales_by_region(report_lines(spark, data_dir), ordered=False),
                              f"{base}/monthly_sales_by_region")
    return RQ.answer_monthly_sales_requests(read_table(spark, data_dir, "dashboard_requests"),
                                            scan_report(spark, base, "monthly_sales_by_region"))


def dashboard_request_answers(spark, data_dir):
    store = report_store(spark)
    publish_reports(lines(spark, data_dir), store)
    return RQ.dashboard_request_answers(read_table(spark, data_dir, "dashboard_requests"), store.parquet(spark))


# --- feed ------------------------------------------------------------------

def feed_redelivery_dedup(spark, data_dir):
    return FD.feed_redelivery_dedup(feed(spark, data_dir))


def feed_batch_audit(spark, data_dir):
    return FD.feed_batch_audit(feed(spark, data_dir))


def _history(spark, data_dir, job) -> LineHistory:
    history = LineHistory(spark, f"{run_folder(spark, job)}/lines")
    history.start(PC.cleaned_copies(raw_lines(spark, data_dir)))
    return history


def incremental_order_line_upsert(spark, data_dir):
    history = _history(spark, data_dir, "incremental_order_line_upsert")
    history.apply_feed(feed(spark, data_dir))
    return history.current()


def resume_feed_after_stop(spark, data_dir, k: int = RESUME_AFTER_BATCH):
    history = _history(spark, data_dir, "resume_feed_after_stop")
    history.apply_feed(feed(spark, data_dir), through_batch=k)
    resumed = LineHistory(spark, history.root)
    resumed.apply_feed(feed(spark, data_dir))
    return resumed.current()


def refresh_reports_after_merge(spark, data_dir):
    history = _history(spark, data_dir, "refresh_reports_after_merge")
    history.apply_feed(feed(spark, data_dir))
    return publish_reports(history.current(REPORT_INPUT_COLUMNS), report_store(spark))


def report_changes_after_merge(spark, data_dir):
    history = _history(spark, data_dir, "report_changes_after_merge")
    before = _written(history.current(G.COMPARED_COLUMNS), f"{history.root}/before")
    history.apply_feed(feed(spark, data_dir))
    return G.report_changes(before, _written(history.current(G.COMPARED_COLUMNS), f"{history.root}/after"))


# --- streaming -------------------------------------------------------------

def _streamed(spark, data_dir, job) -> DataFrame:
    folder = run_folder(spark, job)
    return run_feed_stream(read_feed_stream(spark, table_path(data_dir, "order_line_feed")),
                           f"{folder}/delivered", f"{folder}/checkpoint")


def streaming_clean_order_lines(spark, data_dir):
    return ST.current(_streamed(spark, data_dir, "streaming_clean_order_lines"))


def streaming_monthly_sales_by_region(spark, data_dir):
    return R.monthly_sales_by_region(ST.current(_streamed(spark, data_dir, "streaming_monthly_sales")))


def streaming_top_customers_by_profit(spark, data_dir):
    return R.top_customers_by_profit(ST.current(_streamed(spark, data_dir, "streaming_top_customers")))


def streaming_high_value_lines(spark, data_dir):
    return R.sales_above_threshold(ST.current(_streamed(spark, data_dir, "streaming_high_value_lines")))


def streaming_category_avg_discount(spark, data_dir):
    return R.category_wise_avg_discount(ST.current(_streamed(spark, data_dir, "streaming_category_avg_discount")))


def streaming_kpis(spark, data_dir):
    current = ST.current(_streamed(spark, data_dir, "streaming_kpis")).select(*REPORT_INPUT_COLUMNS)
    return ST.kpis(_written(current, f"{run_folder(spark, 'streaming_kpis')}/lines"))


def streaming_cleaning_audit(spark, data_dir):
    return ST.cleaning_audit(_streamed(spark, data_dir, "streaming_cleaning_audit"))


def streaming_lapsed_customers(spark, data_dir):
    delivered = _streamed(spark, data_dir, "streaming_lapsed_customers")
    today = delivered.where("reason is null").agg(F.max("OrderDate")).first()[0]
    return C.lapsed_customers(ST.current(delivered), today)


def streaming_order_line_history(spark, data_dir):
    arrived = FD.line_versions(_streamed(spark, data_dir, "streaming_order_line_history"))
    starting = PC.clean_order_lines(raw_lines(spark, data_dir), dealt=True)  # only the messages still have to be dealt
    versions = FD.with_no_version(starting).unionByName(CL.by_order(arrived))
    return _written(FD.line_history(versions), f"{run_folder(spark, 'streaming_order_line_history')}/history")


def streaming_monthly_sales_watermarked(spark, data_dir):
    folder = run_folder(spark, "streaming_monthly_sales_watermarked")
    return run_watermarked(read_feed_stream(spark, table_path(data_dir, "order_line_feed")),
                           f"{folder}/monthly", f"{folder}/checkpoint")


def streaming_export_files(spark, data_dir):
    folder = run_folder(spark, "streaming_export_files")
    landing = read_feed_stream(spark, table_path(data_dir, "order_csv_lines"), schema=CSV_LINES_SCHEMA)
    current, _ = run_export_stream(landing, f"{folder}/landed", f"{folder}/checkpoint")
    return _written(current, f"{folder}/lines")


# --- reference SQL ---------------------------------------------------------
# DuckDB statements over views named like the tables of the data folder. Each
# states what the job of the same name returns; tests compare the two.

_CLEAN = PC.CLEAN_ORDER_LINES_SQL


def _with(relations: dict[str, str], body: str) -> str:
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in relations.items())
    return f"WITH {ctes}\n{body}"


def _money(c: str, places: int = 2) -> str:
    return f"CAST(round(sum(CAST({c} AS DECIMAL(28,8))), {places}) AS DOUBLE)"


def _summary(name: str, relation: str, measure: str) -> str:
    return (f"SELECT '{name}' AS report_name, CAST(count(*) AS BIGINT) AS row_count, "
            f"COALESCE({_money(measure, 4)}, 0.0) AS measure_total FROM {relation}")


_REPORT_RELATIONS = {
    "monthly": R.MONTHLY_SALES_BY_REGION_SQL,
    "top": R.TOP_10_CUSTOMERS_BY_PROFIT_SQL,
    "categories": R.CATEGORY_WISE_AVG_DISCOUNT_SQL,
    "above": R.SALES_ABOVE_THRESHOLD_SQL,
    "profitable": R.PROFITABLE_CATEGORIES_SQL,
    "high_discount": R.CUSTOMERS_HIGH_DISCOUNT_SQL,
}
_REPORT_SUMMARY_SQL = "\nUNION ALL\n".join([
    _summary("monthly_sales_by_region", "monthly", "TotalSales"),
    _summary("top_10_customers_by_profit", "top", "TotalProfit"),
    _summary("category_wise_avg_discount", "categories", "AverageDiscount"),
    _summary("sales_above_threshold", "above", "Sales"),
    _summary("profitable_categories", "profitable", "TotalProfit"),
    _summary("customers_high_discount", "high_discount", "AverageDiscountUsed"),
])
_FLAT_SUMMARY_SQL = "\nUNION ALL\n".join([
    _summary("top_10_customers_by_profit", "top", "TotalProfit"),
    _summary("category_wise_avg_discount", "categories", "AverageDiscount"),
    _summary("profitable_categories", "profitable", "TotalProfit"),
    _summary("customers_high_discount", "high_discount", "AverageDiscountUsed"),
])


def _over_lines(body: str, lines_sql: str = _CLEAN) -> str:
    return _with({"lines": lines_sql}, body)


def _over_reports(body: str, lines_sql: str = _CLEAN) -> str:
    return _with({"lines": lines_sql, **_REPORT_RELATIONS,
                  "all_countries": MONTHLY_ALL_COUNTRIES_BODY}, body)


MONTHLY_ALL_COUNTRIES_BODY = f"""
SELECT SalesYear, SalesMonth, {_money('TotalSales')} AS TotalSales
FROM monthly GROUP BY SalesYear, SalesMonth ORDER BY SalesYear, SalesMonth
"""
_LABEL_SQL = ("CASE WHEN length(CustomerName) > 20 THEN substring(CustomerName, 1, 20) || '...' "
              "ELSE CustomerName END")
_PERCENT_SQL = "CAST(CAST(AverageDiscount * 100 AS DECIMAL(20,2)) AS VARCHAR)"
_CURRENCY_SQL = ("'$' || format('{:,.2f}', "
                 "CAST(round(CAST(Sales AS DECIMAL(28,8)), 2) AS DOUBLE))")
_PERIOD_SQL = "printf('%04d-%02d', SalesYear, SalesMonth)"
_STORED_TOP = "(SELECT * FROM top ORDER BY TotalProfit DESC, CustomerName LIMIT 10)"

_TOKEN_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
NULL_TOKENS_SQL = "SELECT " + ", ".join(
    (f"CASE WHEN {c.raw_name} IN ({_TOKEN_LIST}) "
     f"THEN NULL ELSE {c.raw_name} END AS {c.raw_name}") if c.dtype.typeName() == "string" else
    (f"CASE WHEN isnan({c.raw_name}) THEN NULL ELSE {c.raw_name} END AS {c.raw_name}")
    if c.dtype.typeName() == "double" else c.raw_name
    for c in RAW_COLUMNS
) + " FROM order_lines_raw"

MONTHLY_SALES_BY_REGION_SQL = _over_lines(R.MONTHLY_SALES_BY_REGION_SQL)
MONTHLY_SALES_TEXT_KEYS_SQL = _over_lines(R.MONTHLY_SALES_TEXT_KEYS_SQL)
CATEGORY_WISE_AVG_DISCOUNT_SQL = _over_lines(R.CATEGORY_WISE_AVG_DISCOUNT_SQL)
PROFITABLE_CATEGORIES_SQL = _over_lines(R.PROFITABLE_CATEGORIES_SQL)
CUSTOMERS_HIGH_DISCOUNT_SQL = _over_lines(R.CUSTOMERS_HIGH_DISCOUNT_SQL)
SALES_ABOVE_THRESHOLD_SQL = _over_lines(R.SALES_ABOVE_THRESHOLD_SQL)
TOP_10_CUSTOMERS_BY_PROFIT_SQL = _over_lines(R.TOP_10_CUSTOMERS_BY_PROFIT_SQL)
REPORT_SET_SQL = _over_reports(_REPORT_SUMMARY_SQL)
SINK_PARQUET_FLAT_SQL = _over_reports(_FLAT_SUMMARY_SQL)
SINK_PARQUET_BY_DATE_SQL = _over_reports(
    "SELECT *, CAST(year(OrderDate) AS INTEGER) AS year, CAST(month(OrderDate) AS INTEGER) AS month "
    "FROM above")

MONTHLY_SALES_FOR_COUNTRY_SQL = _over_reports(
    "SELECT SalesYear, SalesMonth, TotalSales FROM monthly WHERE Country = "
    + "'" + EXAMPLE_COUNTRY.replace("'", "''") + "' ORDER BY SalesYear, SalesMonth")
MONTHLY_SALES_ALL_COUNTRIES_SQL = _over_reports("SELECT * FROM all_countries ORDER BY 1, 2")
MONTHLY_SALES_GRANULAR_SQL = _over_reports(
    "SELECT * FROM monthly ORDER BY SalesYear, SalesMonth, Country")
KPI_TOTAL_SALES_SQL = _over_reports(f"SELECT {_money('TotalSales')} AS total_sales FROM monthly")
KPI_TOTAL_PROFIT_SQL = _over_reports(
    f"SELECT {_money('TotalProfit')} AS total_profit FROM profitable")
KPI_AVG_DISCOUNT_SQL = _over_reports(
    "SELECT CAST(avg(CAST(AverageDiscount AS DECIMAL(28,8))) AS DOUBLE) AS avg_discount "
    "FROM categories")
KPI_TOTAL_ORDERS_SQL = _over_lines(
    "SELECT CAST(count(*) AS BIGINT) AS order_lines, "
    "CAST(count(DISTINCT OrderNumber) AS BIGINT) AS distinct_orders FROM lines")
KPI_CARDS_SQL = _over_reports(f"""
SELECT CASE WHEN s IS NULL OR s = 0 THEN 'N/A' ELSE printf('%.1fM', s / 1000000.0) END AS totalSales,
       CASE WHEN p IS NULL OR p = 0 THEN 'N/A' ELSE printf('%.1fM', p / 1000000.0) END AS totalProfit,
       CASE WHEN a IS NULL OR a = 0 THEN 'N/A' ELSE printf('%.1f%%', a * 100.0) END AS avgDiscount,
       format('{{:,}}', n) AS totalOrders
FROM (SELECT (SELECT {_money('TotalSales')} FROM monthly) AS s,
             (SELECT {_money('TotalProfit')} FROM profitable) AS p,
             (SELECT CAST(avg(CAST(AverageDiscount AS DECIMAL(28,8))) AS DOUBLE) FROM categories) AS a,
             (SELECT count(*) FROM lines) AS n) k
""")
HIGH_VALUE_ORDERS_SQL = _over_reports(
    "SELECT OrderNumber, CustomerName, Sales FROM above "
    "ORDER BY Sales DESC, OrderNumber NULLS LAST, CustomerName")
STORED_TOP_CUSTOMERS_SQL = _over_reports(f"SELECT * FROM {_STORED_TOP} t")
STORED_CATEGORY_DISCOUNTS_SQL = _over_reports(
    "SELECT * FROM categories ORDER BY AverageDiscount DESC, ProductLine")
STORED_PROFITABLE_CATEGORIES_SQL = _over_reports(
    "SELECT * FROM profitable ORDER BY TotalProfit DESC, ProductLine")
MONTHLY_SALES_HEAD_SQL = _over_reports(
    "SELECT * FROM monthly ORDER BY SalesYear, SalesMonth, TotalSales DESC, Country LIMIT 50")
COUNTRY_OPTIONS_SQL = _over_reports(
    "SELECT Country FROM (SELECT Country FROM monthly UNION SELECT 'All Countries') c "
    "ORDER BY Country")
MONTHLY_SERIES_LABELS_SQL = _over_reports(
    f"SELECT {_PERIOD_SQL} AS Period, TotalSales FROM all_countries ORDER BY Period")
CUSTOMER_LABELS_SQL = _over_lines(
    f"SELECT CustomerName, {_LABEL_SQL} AS label FROM (SELECT DISTINCT CustomerName FROM lines) c")
DISCOUNT_PERCENT_SQL = _over_reports(
    f"SELECT ProductLine, {_PERCENT_SQL} AS discount_percent FROM categories")
CURRENCY_LABELS_SQL = _over_reports(
    f"SELECT Sales, {_CURRENCY_SQL} AS label FROM (SELECT DISTINCT Sales FROM above) s")
TOP_CUSTOMERS_CHART_SQL = _over_reports(
    f"SELECT CustomerName, {_LABEL_SQL} AS label, TotalProfit FROM {_STORED_TOP} t "
    "ORDER BY TotalProfit DESC, CustomerName")
CATEGORY_DISCOUNT_CHART_SQL = _over_reports(
    f"SELECT ProductLine, AverageDiscount, {_PERCENT_SQL} AS discount_percent, "
    f"{_PERCENT_SQL} || '%' AS tooltip FROM categories ORDER BY AverageDiscount DESC, ProductLine")
HIGH_VALUE_ORDERS_TABLE_SQL = _over_reports(
    f"SELECT OrderNumber, CustomerName, Sales, {_CURRENCY_SQL} AS sales_label FROM above "
    "ORDER BY Sales DESC, OrderNumber NULLS LAST, CustomerName")
COUNTRY_SERIES_LABELS_SQL = _over_reports(
    f"SELECT Country, {_PERIOD_SQL} AS Period, TotalSales FROM monthly ORDER BY Country, Period")

_MONTHLY_REQUESTS = ("(SELECT request_id, country FROM dashboard_requests "
                     "WHERE endpoint = '/api/monthly_sales')")
ANSWER_MONTHLY_SALES_REQUESTS_SQL = _over_reports(f"""
SELECT r.request_id, m.SalesYear, m.SalesMonth, m.Country, m.TotalSales
FROM {_MONTHLY_REQUESTS} r JOIN monthly m ON r.country IS NULL
UNION ALL
SELECT r.request_id, a.SalesYear, a.SalesMonth, 'All Countries' AS Country, a.TotalSales
FROM {_MONTHLY_REQUESTS} r JOIN all_countries a ON r.country = 'All Countries'
UNION ALL
SELECT r.request_id, m.SalesYear, m.SalesMonth, r.country AS Country, m.TotalSales
FROM {_MONTHLY_REQUESTS} r JOIN monthly m ON m.Country = r.country AND r.country <> 'All Countries'
""")
DASHBOARD_REQUEST_ANSWERS_SQL = _over_reports("""
SELECT request_id, endpoint, CAST(CASE endpoint
    WHEN '/api/kpis' THEN 1
    WHEN '/api/monthly_sales' THEN CASE
        WHEN d.country IS NULL THEN (SELECT count(*) FROM monthly)
        WHEN d.country = 'All Countries' THEN (SELECT count(*) FROM all_countries)
        ELSE (SELECT count(*) FROM monthly m WHERE m.Country = d.country) END
    WHEN '/api/top_customers' THEN (SELECT count(*) FROM (SELECT * FROM top LIMIT 10) t)
    WHEN '/api/category_discounts' THEN (SELECT count(*) FROM categories)
    WHEN '/api/profitable_categories' THEN (SELECT count(*) FROM profitable)
    WHEN '/api/high_value_orders' THEN (SELECT count(*) FROM above)
  END AS BIGINT) AS record_count
FROM dashboard_requests d
""")

# Feed: distinct messages, cleaned; the newest valid version per key.
_FEED_MESSAGES_SQL = ("SELECT * EXCLUDE (copy_rank) FROM (SELECT *, row_number() OVER "
                      "(PARTITION BY feed_id) AS copy_rank FROM order_line_feed) f WHERE copy_rank = 1")
_FEED_TYPED_SQL = PC.duck_typed_select("messages", keep=("feed_id", "batch_no", "arrived_at"))
_FEED_NEWEST_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY OrderNumber, OrderLineNumber, ProductCode
                               ORDER BY arrived_at DESC, feed_id DESC) AS version_rank
  FROM typed WHERE {PC.VALID_SQL}) v
WHERE version_rank = 1
"""
_STREAM_LINES_SQL = _with(
    {"messages": _FEED_MESSAGES_SQL, "typed": _FEED_TYPED_SQL, "newest": _FEED_NEWEST_SQL},
    PC.duck_enrich("newest"))
_UPSERT_LINES_SQL = _with({"base": _CLEAN, "incoming": _STREAM_LINES_SQL}, """
SELECT * FROM incoming
UNION ALL
SELECT * FROM base b WHERE NOT EXISTS (
  SELECT 1 FROM incoming n WHERE n.OrderNumber IS NOT DISTINCT FROM b.OrderNumber
    AND n.OrderLineNumber = b.OrderLineNumber AND n.ProductCode = b.ProductCode)
""")

FEED_REDELIVERY_DEDUP_SQL = (
    "SELECT * REPLACE (timezone('UTC', arrived_at) AS arrived_at) FROM ("
    + _FEED_MESSAGES_SQL + ") m")
FEED_BATCH_AUDIT_SQL = _with({"messages": _FEED_MESSAGES_SQL, "typed": _FEED_TYPED_SQL}, f"""
SELECT a.batch_no, a.rows, b.messages, b.invalid_messages,
       timezone('UTC', a.first_arrival) AS first_arrival,
       timezone('UTC', a.last_arrival) AS last_arrival
FROM (SELECT batch_no, CAST(count(*) AS BIGINT) AS rows, min(arrived_at) AS first_arrival,
             max(arrived_at) AS last_arrival FROM order_line_feed GROUP BY batch_no) a
JOIN (SELECT batch_no, CAST(count(*) AS BIGINT) AS messages,
             CAST(count(*) FILTER (WHERE NOT {PC.VALID_SQL}) AS BIGINT) AS invalid_messages
      FROM typed GROUP BY batch_no) b ON a.batch_no = b.batch_no
ORDER BY a.batch_no
""")
INCREMENTAL_ORDER_LINE_UPSERT_SQL = _UPSERT_LINES_SQL
RESUME_FEED_AFTER_STOP_SQL = _UPSERT_LINES_SQL
REFRESH_REPORTS_AFTER_MERGE_SQL = _over_reports(_REPORT_SUMMARY_SQL, _UPSERT_LINES_SQL)
STREAMING_CLEAN_ORDER_LINES_SQL = _STREAM_LINES_SQL

ORDER_VALUE_AND_GROWTH_SQL = _with({"lines": _CLEAN, "monthly": R.MONTHLY_SALES_BY_REGION_SQL,
                                    "all_countries": MONTHLY_ALL_COUNTRIES_BODY, "sales": """
SELECT SalesYear, SalesMonth, Country, TotalSales FROM monthly WHERE Country <> 'All Countries'
UNION ALL SELECT SalesYear, SalesMonth, 'All Countries', TotalSales FROM all_countries""", "orders": """
SELECT year(OrderDate) AS y, month(OrderDate) AS m, Country, count(DISTINCT OrderNumber) AS n
FROM lines WHERE Country <> 'All Countries' GROUP BY ALL
UNION ALL SELECT year(OrderDate), month(OrderDate), 'All Countries', count(DISTINCT OrderNumber)
FROM lines GROUP BY ALL"""}, """
SELECT s.SalesYear, s.SalesMonth, s.Country, s.TotalSales, o.n AS Orders,
       s.TotalSales / nullif(o.n, 0) AS AverageOrderValue,
       (s.TotalSales - m.TotalSales) / nullif(m.TotalSales, 0) AS MonthGrowth,
       (s.TotalSales - y.TotalSales) / nullif(y.TotalSales, 0) AS YearGrowth
FROM sales s JOIN orders o ON o.y = s.SalesYear AND o.m = s.SalesMonth AND o.Country = s.Country
LEFT JOIN sales m ON m.Country = s.Country AND m.SalesYear * 12 + m.SalesMonth = s.SalesYear * 12 + s.SalesMonth - 1
LEFT JOIN sales y ON y.Country = s.Country AND y.SalesYear = s.SalesYear - 1 AND y.SalesMonth = s.SalesMonth
""")
REPORT_CHANGES_AFTER_MERGE_SQL = _with({
    "old_lines": _CLEAN, "new_lines": _UPSERT_LINES_SQL,
    "old_report": f"WITH lines AS (FROM old_lines) {R.MONTHLY_SALES_BY_REGION_SQL}",
    "new_report": f"WITH lines AS (FROM new_lines) {R.MONTHLY_SALES_BY_REGION_SQL}",
    "added": f"""
SELECT year(OrderDate) AS y, month(OrderDate) AS m, Country, {_money('Sales')} AS s FROM new_lines n
WHERE NOT EXISTS (FROM old_lines o WHERE o.OrderNumber IS NOT DISTINCT FROM n.OrderNumber
                  AND o.OrderLineNumber = n.OrderLineNumber AND o.ProductCode = n.ProductCode) GROUP BY ALL"""}, """
SELECT SalesYear, SalesMonth, Country, o.TotalSales AS SalesBefore, n.TotalSales AS SalesAfter,
       round(coalesce(n.TotalSales, 0) - coalesce(o.TotalSales, 0), 2) AS Change, coalesce(a.s, 0) AS NewSales
FROM old_report o FULL JOIN new_report n USING (SalesYear, SalesMonth, Country)
LEFT JOIN added a ON a.y = SalesYear AND a.m = SalesMonth AND a.Country = Country
WHERE o.TotalSales IS DISTINCT FROM n.TotalSales
""")
STREAMING_MONTHLY_SALES_BY_REGION_SQL = _over_lines(R.MONTHLY_SALES_BY_REGION_SQL, _STREAM_LINES_SQL)
STREAMING_TOP_CUSTOMERS_BY_PROFIT_SQL = _over_lines(R.TOP_10_CUSTOMERS_BY_PROFIT_SQL,
                                                    _STREAM_LINES_SQL)
STREAMING_HIGH_VALUE_LINES_SQL = _over_lines(R.SALES_ABOVE_THRESHOLD_SQL, _STREAM_LINES_SQL)
STREAMING_CATEGORY_AVG_DISCOUNT_SQL = _over_lines(R.CATEGORY_WISE_AVG_DISCOUNT_SQL,
                                                  _STREAM_LINES_SQL)
STREAMING_KPIS_SQL = _over_reports(f"""
SELECT (SELECT {_money('TotalSales')} FROM monthly) AS total_sales,
       (SELECT {_money('TotalProfit')} FROM profitable) AS total_profit,
       (SELECT CAST(count(*) AS BIGINT) FROM lines) AS order_lines,
       (SELECT CAST(count(DISTINCT OrderNumber) AS BIGINT) FROM lines) AS distinct_orders
""", _STREAM_LINES_SQL)
STREAMING_CLEANING_AUDIT_SQL = _with(
    {"messages": _FEED_MESSAGES_SQL, "typed": _FEED_TYPED_SQL, "newest": _FEED_NEWEST_SQL}, f"""
SELECT CAST((SELECT count(*) FROM order_line_feed) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM order_line_feed) - (SELECT count(*) FROM messages) AS BIGINT)
         AS redelivered_rows,
       CAST((SELECT count(*) FROM typed WHERE NOT {PC.VALID_SQL}) AS BIGINT) AS invalid_messages,
       CAST((SELECT count(*) FROM typed WHERE {PC.VALID_SQL}) - (SELECT count(*) FROM newest)
         AS BIGINT) AS superseded_messages,
       CAST((SELECT count(*) FROM newest) AS BIGINT) AS current_lines
""")
