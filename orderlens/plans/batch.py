"""The batch reporting job: export lines to stored reports and a run manifest.

Steps: map missing tokens to NULL, clean once, keep the report columns of the cleaned
lines cached while six reports fan out, store every report as Parquet under a
catalog table, release the cache, and summarise what was stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from orderlens.plans.cleaning import clean_order_lines
from orderlens.plans.report_store import ReportStore, check_stored, stacked
from orderlens.plans.report_set import REPORT_INPUT_COLUMNS, build_reports, summarise_reports
from orderlens.schema import (
    MIN_DISCOUNT,
    MIN_PROFIT,
    PROFIT_MARGIN,
    SALES_THRESHOLD,
    TOP_K,
)
from orderlens.sources.null_tokens import null_tokens


@contextmanager
def shared_lines(lines: DataFrame) -> Iterator[DataFrame]:
    """The report columns of ``lines``, kept on disk while several jobs read them, then released.

    In memory, a task would have to hold its whole partition at once.

    The cache is filled once up front so that report jobs started together do not
    each compute the cleaning shuffle.
    """
    shared = lines.select(*REPORT_INPUT_COLUMNS).persist(StorageLevel.DISK_ONLY)
    try:
        shared.count()
        yield shared
    finally:
        shared.unpersist()


@contextmanager
def kept_totals(reports: dict[str, DataFrame]) -> Iterator[dict[str, DataFrame]]:
    """The reports; those with totals stay on disk once computed, while several jobs read them.

    Single order lines are not kept: picking them again from the lines costs less than a copy of them.
    """
    totals = [df.persist(StorageLevel.DISK_ONLY) for name, df in reports.items() if name != "sales_above_threshold"]
    try:
        yield reports
    finally:
        for kept in totals:
            kept.unpersist()


def publish_reports(lines: DataFrame, store: ReportStore, threshold: float = SALES_THRESHOLD,
                    k: int = TOP_K, min_discount: float = MIN_DISCOUNT,
                    min_profit: float = MIN_PROFIT) -> DataFrame:
    """Build the six reports from ``lines`` once, replace the stored copies, summarise them.

    Only the columns the reports read are cached, and the cache is released
    whether or not the writes succeed. Write errors propagate.
    """
    with shared_lines(lines) as shared:
        store.write(build_reports(shared, threshold, k, min_discount, min_profit,
                                  ordered=False))
    return summarise_reports(store.tables(lines.sparkSession))


def sales_report_batch(exported: DataFrame, store: ReportStore,
                       margin: float = PROFIT_MARGIN, **params) -> DataFrame:
    """Clean typed export lines, report, store; return the manifest of stored reports."""
    return publish_reports(clean_order_lines(null_tokens(exported), margin), store, **params)


def round_trip(lines: DataFrame, store: ReportStore) -> DataFrame:
    """Store the six reports, fail unless they read back unchanged by name, and return all stored rows.

    What was written is also what is compared: totals are kept, not added up again. They are kept in as many
    parts as they were shuffled to, so they are rebalanced into few files.
    """
    with shared_lines(lines) as shared, kept_totals(build_reports(shared, ordered=False)) as built:
        store.write({name: df.hint("rebalance") if df.storageLevel.useDisk else df for name, df in built.items()})
        stored = store.tables(lines.sparkSession)
        check_stored(built, stored)
    return stacked(stored)
