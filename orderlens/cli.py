"""Launch the reporting job: ``spark-submit orderlens/cli.py EXPORTS STORE``.

EXPORTS is a folder of CSV export files, STORE the folder in which the reports are kept.
A later run reads them with ``ReportStore(STORE).tables(spark)``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from orderlens.plans.batch import sales_report_batch
from orderlens.plans.report_store import DATABASE, ReportStore
from orderlens.sources.csv_lines import read_csv_exports


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orderlens", description="Build the sales reports from a folder of CSV exports.")
    parser.add_argument("exports", help="folder of CSV export files")
    parser.add_argument("store", help="folder that keeps the reports")
    parser.add_argument("--database", default=DATABASE, help="catalog database that names the reports")
    given = parser.parse_args(argv)
    spark = SparkSession.builder.appName("orderlens").getOrCreate()
    sales_report_batch(read_csv_exports(spark, given.exports), ReportStore(given.store.rstrip("/"), given.database)).show(
        truncate=False)


if __name__ == "__main__":
    main()
