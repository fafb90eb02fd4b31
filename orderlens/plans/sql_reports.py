"""The six reports as parameterised Spark SQL over a named view of cleaned lines.

Statements live in ``sql/<report>.sql``. The view name is bound with
``IDENTIFIER(:view)`` and thresholds as typed parameter values, so no caller
text is ever pasted into SQL.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans.report_set import summarise_reports
from orderlens.schema import MIN_DISCOUNT, MIN_PROFIT, REPORT_NAMES, SALES_THRESHOLD, TOP_K

SQL_DIR = Path(__file__).with_name("sql")
JOB_VIEW = "sales_data"
STANDALONE_VIEW = "sales_data_cleaned"


def statement(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def register_lines(lines: DataFrame, view: str = JOB_VIEW) -> None:
    """Name the cleaned lines for SQL (session-scoped temporary view)."""
    lines.createOrReplaceTempView(view)


def sql_report(spark: SparkSession, name: str, view: str = JOB_VIEW, **params) -> DataFrame:
    """Run one report statement with bound parameters over ``view``."""
    text = statement(name)
    used = set(re.findall(r":([a-z_]+)", text))
    args = {"view": view, **{k: v for k, v in params.items() if k in used}}
    missing = used - set(args)
    if missing:
        raise ValueError(f"report {name} needs parameter(s) {sorted(missing)}")
    return spark.sql(text, args=args)


def sql_reports(spark: SparkSession, lines: DataFrame, view: str = JOB_VIEW,
                threshold: float = SALES_THRESHOLD, k: int = TOP_K,
                min_discount: float = MIN_DISCOUNT,
                min_profit: float = MIN_PROFIT) -> dict[str, DataFrame]:
    """The six reports run as SQL over ``lines``, which are named ``view`` only while the statements are analysed."""
    params = {"threshold": float(threshold), "k": int(k),
              "min_discount": float(min_discount), "min_profit": float(min_profit)}
    register_lines(lines, view)
    try:
        return {n: sql_report(spark, n, view, **params) for n in REPORT_NAMES}
    finally:
        spark.catalog.dropTempView(view)


def sql_report_set(spark: SparkSession, lines: DataFrame, view: str = JOB_VIEW,
                   **params) -> DataFrame:
    """One summary row per report, from the SQL statements."""
    return summarise_reports(sql_reports(spark, lines, view, **params))
