"""Report writers."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dates import calendar_parts
from orderlens.sources.reports import stored_schema


def register_tables(spark: SparkSession, database: str, folders: Mapping[str, str]) -> None:
    """Name the reports stored as Parquet in ``folders``: one catalog table for each, over its folder.

    A table of that name now shows the new folder; the files it showed before stay where they are.
    Tables with other names are left alone.
    """
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
        raise ValueError(f"not a plain database name: {database!r}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, folder in folders.items():
        table = f"{database}.{name}"
        if spark.catalog.tableExists(table):
            quoted = folder.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{quoted}'")
            spark.catalog.refreshTable(table)
        else:
            spark.catalog.createTable(table, path=folder, source="parquet", schema=stored_schema(name))


def write_parquet_by_date(df: DataFrame, path: str) -> None:
    """Write rows with an ``OrderDate`` under ``year=/month=`` folders of that date.

    The whole folder is replaced, so months present only in an earlier write
    disappear. Rows are rebalanced on the folder keys first: each month is written
    by few tasks, and a month holding most rows is split by adaptive execution
    instead of landing in one task.
    """
    year, month = calendar_parts("OrderDate")
    out = df.withColumns({"year": year, "month": month})
    (out.hint("rebalance", "year", "month")
     .write.mode("overwrite").partitionBy("year", "month").parquet(path))


def write_parquet_by_period(df: DataFrame, path: str) -> None:
    """Write the monthly report under ``SalesYear=/SalesMonth=`` folders, replacing them."""
    (df.hint("rebalance", "SalesYear", "SalesMonth")
     .write.mode("overwrite").partitionBy("SalesYear", "SalesMonth").parquet(path))


def write_parquet_flat(df: DataFrame, path: str) -> None:
    """Write a report unpartitioned, replacing the folder; an empty report stays readable."""
    df.write.mode("overwrite").parquet(path)


def store_reports_parquet(reports: Mapping[str, DataFrame], base: str) -> None:
    """Write every report under ``base/<name>`` by the layout rules.

    A report with ``OrderDate`` is partitioned by its year and month; otherwise one
    with ``SalesYear`` and ``SalesMonth`` by those; anything else is unpartitioned.
    """
    for name, df in reports.items():
        path = f"{base.rstrip('/')}/{name}"
        if "OrderDate" in df.columns:
            write_parquet_by_date(df, path)
        elif "SalesYear" in df.columns and "SalesMonth" in df.columns:
            write_parquet_by_period(df, path)
        else:
            write_parquet_flat(df, path)


def json_records(df: DataFrame) -> DataFrame:
    """One JSON object per row, keyed by column name; NULL is written as null."""
    return df.select(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]),
                               {"ignoreNullFields": "false"}).alias("json"))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write rows as JSON Lines (one object per line) in parallel, replacing ``path``."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
