"""Column layout of raw and cleaned order lines, report schemas and defaults.

Raw order lines arrive as a fixed 25-column export. Cleaning renames, types,
reorders and fills them; the table below is the single place that says how.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class ColumnSpec:
    raw_name: str
    clean_name: str
    dtype: DataType
    fill: object  # value that replaces a missing cell after typing; None: keep NULL


INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()

NA = "N/A"

# The 25 raw columns in export order: raw name, cleaned name, type, fill value.
RAW_COLUMNS: tuple[ColumnSpec, ...] = (
    ColumnSpec("ORDERNUMBER", "OrderNumber", INT, None),
    ColumnSpec("QUANTITYORDERED", "QuantityOrdered", INT, 0),
    ColumnSpec("PRICEEACH", "PriceEach", DOUBLE, 0.0),
    ColumnSpec("ORDERLINENUMBER", "OrderLineNumber", INT, 0),
    ColumnSpec("SALES", "Sales", DOUBLE, 0.0),
    ColumnSpec("ORDERDATE", "OrderDate", STRING, None),
    ColumnSpec("STATUS", "Status", STRING, NA),
    ColumnSpec("QTR_ID", "QTR_ID", INT, 0),
    ColumnSpec("MONTH_ID", "MONTH_ID", INT, 0),
    ColumnSpec("YEAR_ID", "YEAR_ID", INT, 0),
    ColumnSpec("PRODUCTLINE", "ProductLine", STRING, NA),
    ColumnSpec("MSRP", "MSRP", INT, 0),
    ColumnSpec("PRODUCTCODE", "ProductCode", STRING, NA),
    ColumnSpec("CUSTOMERNAME", "CustomerName", STRING, NA),
    ColumnSpec("PHONE", "Phone", STRING, NA),
    ColumnSpec("ADDRESSLINE1", "AddressLine1", STRING, NA),
    ColumnSpec("ADDRESSLINE2", "AddressLine2", STRING, NA),
    ColumnSpec("CITY", "City", STRING, NA),
    ColumnSpec("STATE", "State", STRING, NA),
    ColumnSpec("POSTALCODE", "PostalCode", STRING, NA),
    ColumnSpec("COUNTRY", "Country", STRING, NA),
    ColumnSpec("TERRITORY", "Territory", STRING, NA),
    ColumnSpec("CONTACTLASTNAME", "ContactLastName", STRING, NA),
    ColumnSpec("CONTACTFIRSTNAME", "ContactFirstName", STRING, NA),
    ColumnSpec("DEALSIZE", "DealSize", STRING, NA),
)

RAW_NAMES = tuple(c.raw_name for c in RAW_COLUMNS)
RAW_SCHEMA = StructType([StructField(c.raw_name, c.dtype, True) for c in RAW_COLUMNS])

# Cleaned layout, in output order.
CLEAN_ORDER = (
    "OrderNumber", "OrderDate", "Status", "ProductLine", "QuantityOrdered", "PriceEach",
    "Sales", "DealSize", "MSRP", "ProductCode", "CustomerName", "Phone", "AddressLine1",
    "AddressLine2", "City", "State", "PostalCode", "Country", "Territory",
    "ContactLastName", "ContactFirstName", "QTR_ID", "MONTH_ID", "YEAR_ID",
    "OrderLineNumber",
)
BY_CLEAN_NAME = {c.clean_name: c for c in RAW_COLUMNS}

# Raw columns without which cleaning cannot decide identity or validity.
REQUIRED_RAW = ("ORDERNUMBER", "ORDERLINENUMBER", "PRODUCTCODE", "ORDERDATE", "SALES",
                "QUANTITYORDERED", "MSRP")

NUMERIC_FILL_COLUMNS = ("QuantityOrdered", "PriceEach", "Sales", "MSRP", "QTR_ID",
                        "MONTH_ID", "YEAR_ID", "OrderLineNumber")
STRING_FILL_COLUMNS = tuple(n for n in CLEAN_ORDER if BY_CLEAN_NAME[n].dtype == STRING
                            and n != "OrderDate")

LINE_KEY = ("OrderNumber", "OrderLineNumber", "ProductCode")
DERIVED_COLUMNS = ("DISCOUNT", "COMMISSION", "Profit")
CLEAN_COLUMNS = CLEAN_ORDER + DERIVED_COLUMNS


def clean_type(name: str) -> DataType:
    if name == "OrderDate":
        return DateType()
    if name in DERIVED_COLUMNS:
        return DOUBLE
    return BY_CLEAN_NAME[name].dtype


CLEAN_SCHEMA = StructType([StructField(n, clean_type(n), True) for n in CLEAN_COLUMNS])

# Arrival envelope of the incremental feed, ahead of the 25 raw columns.
FEED_ENVELOPE = StructType([
    StructField("feed_id", LongType(), True),
    StructField("batch_no", INT, True),
    StructField("arrived_at", TimestampType(), True),
])
FEED_SCHEMA = StructType(FEED_ENVELOPE.fields + RAW_SCHEMA.fields)

# Defaults of the reporting job.
DATE_PATTERN = "M/d/yyyy H:mm"
PROFIT_MARGIN = 0.30
SALES_THRESHOLD = 5000.0
MIN_DISCOUNT = 0.10
MIN_PROFIT = 0.0
TOP_K = 10
HEAD_ROWS = 50
ALL_COUNTRIES = "All Countries"

# Cell texts that a spreadsheet-style CSV reader treats as missing by default.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

REPORT_SCHEMAS = {
    "monthly_sales_by_region": StructType([
        StructField("SalesYear", INT), StructField("SalesMonth", INT),
        StructField("Country", STRING), StructField("TotalSales", DOUBLE)]),
    "top_10_customers_by_profit": StructType([
        StructField("CustomerName", STRING), StructField("TotalProfit", DOUBLE)]),
    "category_wise_avg_discount": StructType([
        StructField("ProductLine", STRING), StructField("AverageDiscount", DOUBLE)]),
    "sales_above_threshold": StructType([
        StructField("OrderNumber", INT), StructField("OrderDate", DateType()),
        StructField("CustomerName", STRING), StructField("ProductLine", STRING),
        StructField("Sales", DOUBLE)]),
    "profitable_categories": StructType([
        StructField("ProductLine", STRING), StructField("TotalProfit", DOUBLE)]),
    "customers_high_discount": StructType([
        StructField("CustomerName", STRING), StructField("AverageDiscountUsed", DOUBLE),
        StructField("TotalSales", DOUBLE)]),
}
REPORT_NAMES = tuple(REPORT_SCHEMAS)

# Column summed for each report in a run manifest.
REPORT_MEASURES = {
    "monthly_sales_by_region": "TotalSales",
    "top_10_customers_by_profit": "TotalProfit",
    "category_wise_avg_discount": "AverageDiscount",
    "sales_above_threshold": "Sales",
    "profitable_categories": "TotalProfit",
    "customers_high_discount": "AverageDiscountUsed",
}
