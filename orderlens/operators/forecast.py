"""Forecasts that continue monthly sales, by smoothing level and season."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import round_half_up
from orderlens.operators.dashboard import monthly_sales_all_countries
from orderlens.schema import ALL_COUNTRIES

YEAR = 12


def smooth(sales: np.ndarray, level_weight: float, season_weight: float) -> tuple[np.ndarray, float]:
    """The next twelve months after a series of at least 24, and the mean error of its one-month forecasts."""
    level = sales[:YEAR].mean()
    season, errors = list(sales[:YEAR] - level), []
    for t in range(YEAR, len(sales)):
        error = sales[t] - level - season[t - YEAR]
        errors.append(abs(error))
        level += level_weight * error
        season.append(season_weight * (sales[t] - level) + (1 - season_weight) * season[t - YEAR])
    return np.maximum(level + np.array(season[-YEAR:]), 0), float(np.mean(errors))


def sales_forecast(monthly: DataFrame, level_weight: float = 0.1, season_weight: float = 0.3) -> DataFrame:
    """The next twelve months of the monthly report, per country and for all countries together.

    Months without sales count as 0 from a country's first month to the report's last one. Countries
    with less than two years give no rows. ``MeanError`` tells how far forecasts of one month were off. Each
    country is one short series, whatever the number of orders behind it.
    """
    everywhere = monthly_sales_all_countries(monthly).withColumn("Country", F.lit(ALL_COUNTRIES))
    months = F.col("SalesYear") * YEAR + F.col("SalesMonth") - 1
    series = monthly.where(F.col("Country") != ALL_COUNTRIES).unionByName(everywhere.select(monthly.columns)).select(
        "Country", months.alias("month"), "TotalSales")
    last = monthly.agg(F.max(months)).first()[0]

    def continued(country: pd.DataFrame) -> pd.DataFrame:
        first = country["month"].min()
        sales = np.zeros(last - first + 1)
        sales[country["month"] - first] = country["TotalSales"]
        forecast, error = smooth(sales, level_weight, season_weight) if len(sales) >= 2 * YEAR else (np.empty(0), 0.0)
        names = pd.Series([country["Country"].iloc[0]] * len(forecast), dtype=object)
        return pd.DataFrame({"Country": names, "month": last + 1 + np.arange(len(forecast)), "sales": forecast, "error": error})

    return series.groupBy("Country").applyInPandas(continued, "Country string, month int, sales double, error double").select(
        "Country", F.floor(F.col("month") / YEAR).cast("int").alias("SalesYear"), (F.col("month") % YEAR + 1).alias("SalesMonth"),
        round_half_up("sales", 2).alias("ForecastSales"), round_half_up("error", 2).alias("MeanError"))
