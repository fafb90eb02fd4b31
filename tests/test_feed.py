"""Feed merging: resume after a stop equals one run; re-applying changes nothing."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, raw_frame, raw_row
from orderlens import jobs
from orderlens.operators import feed as FD
from orderlens.operators.feed import feed_batch_audit, feed_redelivery_dedup
from orderlens.plans.cleaning import clean_columns, clean_order_lines, cleaned_copies
from orderlens.plans.line_history import LineHistory
from orderlens.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, FEED_SCHEMA


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def whole(spark, small):
    return sorted_rows(jobs.incremental_order_line_upsert(spark, small))


def test_one_row_per_key(spark, small):
    merged = jobs.incremental_order_line_upsert(spark, small)
    keys = merged.groupBy("OrderNumber", "OrderLineNumber", "ProductCode").count()
    assert keys.where(F.col("count") > 1).count() == 0


@pytest.mark.parametrize("k", [-1, 200, 1200, 100000])
def test_resume_equals_single_run(spark, small, whole, k):
    assert sorted_rows(jobs.resume_feed_after_stop(spark, small, k)) == whole


def test_batches_one_at_a_time_and_replays(spark, small, whole, scratch):
    history = LineHistory(spark, f"{scratch}/lines")
    history.start(jobs.lines(spark, small))
    feed = jobs.feed(spark, small)
    batches = sorted(r.batch_no for r in feed.select("batch_no").distinct().collect())
    for b in batches[:: max(1, len(batches) // 4)]:
        assert history.apply_feed(feed, through_batch=b) == b
    assert history.apply_feed(feed) == history.apply_feed(feed) == batches[-1]
    history.start(jobs.lines(spark, small).limit(1))
    assert sorted_rows(history.current()) == whole


def test_redelivery_and_audit(spark, small):
    feed = jobs.feed(spark, small)
    distinct_ids = feed.select("feed_id").distinct().count()
    assert feed_redelivery_dedup(feed).count() == distinct_ids
    audit = feed_batch_audit(feed).agg(F.sum("rows"), F.sum("messages")).first()
    assert audit[0] == feed.count() and audit[1] == distinct_ids


@pytest.mark.parametrize("stopped", ["start", "apply_feed"])
def test_a_run_stopped_before_its_end_changes_nothing(spark, small, whole, scratch, monkeypatch, stopped):
    history = LineHistory(spark, f"{scratch}/lines")
    finish = history._finish
    steps = {"start": lambda: history.start(jobs.lines(spark, small)), "apply_feed": lambda: history.apply_feed(jobs.feed(spark, small))}

    def stop(_):
        raise InterruptedError

    for name, step in steps.items():
        if name == stopped:
            before = history.last_batch()
            monkeypatch.setattr(history, "_finish", stop)
            with pytest.raises(InterruptedError):
                step()
            assert history.last_batch() == before
            if name == "apply_feed":
                assert sorted_rows(history.current()) == sorted_rows(jobs.lines(spark, small))
            monkeypatch.setattr(history, "_finish", finish)
        step()
    assert sorted_rows(LineHistory(spark, f"{scratch}/lines").current()) == whole


def feed_frame(spark, messages):
    """Feed rows from ``(feed_id, hour of arrival, raw values)``."""
    return spark.createDataFrame([(i, 0, datetime(2021, 3, 1, hour), *raw_row(ORDERDATE="2/5/2021 12:19", **values))
                                  for i, hour, values in messages], FEED_SCHEMA)


def test_newest_valid_version_wins(spark, scratch):
    # messages made up for this test
    feed = feed_frame(spark, [
        (1, 1, dict(ORDERNUMBER=1, SALES=10.0)), (2, 2, dict(ORDERNUMBER=1, SALES=11.0)),    # a correction
        (3, 3, dict(ORDERNUMBER=1, SALES=-5.0)),                                              # newest, but invalid
        (4, 5, dict(ORDERNUMBER=2, SALES=20.0)), (5, 5, dict(ORDERNUMBER=2, SALES=21.0)),    # arrived together
        (6, 6, dict(ORDERNUMBER=3, SALES=30.0)), (6, 6, dict(ORDERNUMBER=3, SALES=30.0)),    # delivered twice
        (7, 7, dict(ORDERNUMBER=None, SALES=40.0))])
    history = LineHistory(spark, f"{scratch}/lines")
    history.start(spark.createDataFrame([], CLEAN_SCHEMA))
    assert history.current().isEmpty() and history.invalid_messages().isEmpty()
    history.apply_feed(feed)
    got = {r["OrderNumber"]: r["Sales"] for r in history.current().collect()}
    assert got == {1: 11.0, 2: 21.0, 3: 30.0, None: 40.0}
    assert [(r["feed_id"], r["reason"]) for r in history.invalid_messages().collect()] == [(3, "sales")]


def test_starting_lines_may_hold_copies(spark, scratch):
    # lines made up for this test: copies of one line that differ in sales, and in a column that few read
    copies = raw_frame(spark, [raw_row(ORDERDATE="2/5/2021 12:19", **values) for values in (
        dict(SALES=10.0), dict(SALES=12.0, CITY="b"), dict(SALES=12.0, CITY="a"), dict(ORDERNUMBER=None), dict(ORDERNUMBER=None))])
    history = LineHistory(spark, f"{scratch}/lines")
    history.start(cleaned_copies(copies))
    assert sorted_rows(history.current()) == sorted_rows(clean_order_lines(copies))
    assert history.versions().count() == 2
    for columns in (("Sales", "City"), ("OrderNumber", "Profit"), ("OrderNumber",)):
        expected = sorted_rows(clean_order_lines(copies).select(*columns))
        assert sorted_rows(history.current(columns)) == sorted_rows(clean_columns(copies, columns)) == expected


def test_the_feed_is_read_once(spark, scratch):
    # messages made up for this test, in three batches; each row counts itself when it is read
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    rows = [(i, i % 3, datetime(2021, 3, 1), *raw_row(ORDERDATE="2/5/2021 12:19", ORDERNUMBER=i)) for i in range(80)]
    feed = spark.createDataFrame(spark.sparkContext.parallelize(rows, 8).map(counted), FEED_SCHEMA, verifySchema=False)
    history = LineHistory(spark, f"{scratch}/lines")
    history.start(spark.createDataFrame([], CLEAN_SCHEMA))
    read.value = 0
    assert history.apply_feed(feed) == 2
    assert 80 <= read.value < 160
    assert history.apply_feed(feed) == history.apply_feed(feed.limit(0)) == 2
    assert history.delivered().count() == history.current().count() == 80


def test_history_of_a_line(spark):
    # messages made up for this test; the second correction arrives before the first
    feed = feed_frame(spark, [(2, 4, dict(SALES=12.0)), (1, 2, dict(SALES=11.0)), (1, 2, dict(SALES=11.0)), (3, 5, dict(SALES=-1.0)),
                              (5, 4, dict(SALES=12.0))])
    stored = FD.delivered_lines(feed_frame(spark, [(0, 0, dict(SALES=10.0))]))
    versions = FD.with_no_version(stored).unionByName(FD.line_versions(FD.delivered_lines(feed)))
    got = [(r["Sales"], r["feed_id"], r["valid_from"] and r["valid_from"].hour, r["valid_to"] and r["valid_to"].hour)
           for r in FD.line_history(versions).collect()]
    assert sorted(got) == [(10.0, None, None, 2), (11.0, 1, 2, 4), (12.0, 2, 4, 4), (12.0, 5, 4, None)]


def test_newest_rows_of_the_history_are_the_merged_lines(spark, small, whole):
    history = jobs.streaming_order_line_history(spark, small)
    assert sorted_rows(history.where("valid_to is null").select(*CLEAN_COLUMNS)) == whole
