"""Stored reports that a later run finds by name.

Layout under ``place``::

    runs/<run>/<report>/    Parquet, by date, by period or flat
    published/seq=N/        one JSON row: the run that counts from then on

A run writes its reports to a folder of its own and then publishes all of them at once, so
readers never see half a run, and a failed one changes nothing. Folders of earlier runs stay.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderlens.schema import REPORT_NAMES
from orderlens.sinks.writers import register_tables, store_reports_parquet
from orderlens.sources.reports import report_path, scan_report, scan_report_table

DATABASE = "orderlens_reports"
STACKED = ("SalesYear", "SalesMonth", "Country", "OrderNumber", "OrderDate", "CustomerName", "ProductLine",
           "Sales", "TotalSales", "TotalProfit", "AverageDiscount", "AverageDiscountUsed")


@dataclass(frozen=True)
class ReportStore:
    """The six reports in one folder, named as tables of a catalog database."""

    place: str
    database: str = DATABASE

    def _published(self, spark: SparkSession) -> Row | None:
        try:
            runs = spark.read.schema("run string").json(f"{self.place}/published")
        except AnalysisException:
            return None
        if "seq" not in runs.columns:
            return None
        return runs.where("run is not null").orderBy(F.desc("seq"), "run").first()

    def write(self, reports: dict[str, DataFrame]) -> None:
        """Replace all stored reports; each is written once, the six as concurrent jobs.

        The reports are small next to the shared input, so one at a time would leave
        most of the cluster idle. A failed write raises after the others finish.
        """
        spark = next(iter(reports.values())).sparkSession
        run = uuid.uuid4().hex
        with ThreadPoolExecutor(max_workers=len(reports)) as pool:
            writes = [pool.submit(store_reports_parquet, {name: df}, self._base(run)) for name, df in reports.items()]
            for one in writes:
                one.result()
        last = self._published(spark)
        marker = spark.createDataFrame([(run,)], "run string").coalesce(1)
        marker.write.mode("append").json(f"{self.place}/published/seq={last['seq'] + 1 if last else 0}")
        self._register(spark, run)

    def _base(self, run: str) -> str:
        return f"{self.place}/runs/{run}"

    def _register(self, spark: SparkSession, run: str) -> None:
        register_tables(spark, self.database, {n: report_path(self._base(run), n) for n in REPORT_NAMES})

    def _current(self, spark: SparkSession) -> str:
        last = self._published(spark)
        if last is None:
            raise FileNotFoundError(f"no reports are stored in {self.place}")
        return last["run"]

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """The stored reports, read as tables by name."""
        self._register(spark, self._current(spark))
        return {n: scan_report_table(spark, self.database, n) for n in REPORT_NAMES}

    def parquet(self, spark: SparkSession) -> dict[str, DataFrame]:
        """The stored reports, read from their folders."""
        base = self._base(self._current(spark))
        return {n: scan_report(spark, base, n) for n in REPORT_NAMES}


def stacked(reports: dict[str, DataFrame]) -> DataFrame:
    """All rows of all reports under ``report_name``; columns that a report lacks are NULL."""
    named = [df.select(F.lit(name).alias("report_name"), "*") for name, df in reports.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named).select("report_name", *STACKED)


def differing_rows(report: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows that one of the two holds more often than the other; ``n`` is positive if ``report`` does.

    Rows are dealt to partitions before they are counted. Hardly any two rows of a report are equal, so
    counting ahead of the shuffle would keep every row that a task reads in its memory.
    """
    both = report.withColumn("n", F.lit(1)).unionByName(stored.withColumn("n", F.lit(-1)))
    dealt_by = [c for c, kind in report.dtypes if kind != "double"]  # Spark would deal again for grouping by doubles
    return both.repartition(*dealt_by).groupBy(*report.columns).agg(F.sum("n").alias("n")).where("n != 0")


def check_stored(reports: dict[str, DataFrame], stored: dict[str, DataFrame]) -> None:
    """Raise unless the stored reports have exactly the rows of ``reports``, counting repeats."""
    differing = [differing_rows(df, stored[name]).select(F.lit(name).alias("report_name")) for name, df in reports.items()]
    names = [r["report_name"] for r in reduce(DataFrame.unionByName, differing).distinct().collect()]
    if names:
        raise RuntimeError(f"stored reports differ from what was written: {', '.join(sorted(names))}")
