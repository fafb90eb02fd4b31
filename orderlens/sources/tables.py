"""Parquet tables of a data folder, one ``<name>.parquet`` per table.

The project's tables are read with their declared schemas: an absent optional column
reads as NULL, and column pruning and filters still reach the scan. An order-line
table that lacks a required column is refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from orderlens.schema import FEED_SCHEMA, RAW_SCHEMA, REQUIRED_RAW

CSV_LINES_SCHEMA = StructType([
    StructField("file_name", StringType(), True),
    StructField("line_number", LongType(), True),
    StructField("line", BinaryType(), True),
])
REQUESTS_SCHEMA = StructType([
    StructField("request_id", LongType(), True),
    StructField("requested_at", TimestampType(), True),
    StructField("endpoint", StringType(), True),
    StructField("country", StringType(), True),
])
TABLE_SCHEMAS = {
    "order_lines_raw": RAW_SCHEMA,
    "order_line_feed": FEED_SCHEMA,
    "order_csv_lines": CSV_LINES_SCHEMA,
    "dashboard_requests": REQUESTS_SCHEMA,
}


ORDER_LINE_TABLES = ("order_lines_raw", "order_line_feed")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder, with its declared schema when it has one.

    Raises ``ValueError`` naming the columns that an order-line table must have and lacks.
    """
    reader = spark.read
    if name in ORDER_LINE_TABLES:
        held = {c.upper() for c in reader.parquet(table_path(data_dir, name)).columns}
        if missing := [c for c in REQUIRED_RAW if c not in held]:
            raise ValueError(f"{name} lacks required column(s): {', '.join(missing)}")
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
