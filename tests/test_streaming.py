"""The feed as a stream: many micro-batches and a restart give the batch results."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from orderlens import jobs
from orderlens.operators import reports as R
from orderlens.streaming import feed_stream as ST
from orderlens.streaming.watermarked import run_watermarked


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def feed_files(spark, tmp_path_factory):
    """The small feed split into one file per arrival year, in arrival order."""
    root = str(tmp_path_factory.mktemp("feed"))
    feed = jobs.feed(spark, data_dir("sf0.001"))
    feed.withColumn("y", F.year("arrived_at")).write.partitionBy("y").parquet(f"{root}/parts")
    flat = f"{root}/flat"
    os.makedirs(flat)
    for i, part in enumerate(sorted(glob.glob(f"{root}/parts/y=*"))):
        for j, f in enumerate(sorted(glob.glob(f"{part}/*.parquet"))):
            shutil.copy(f, f"{flat}/feed-{i:03d}-{j:03d}.parquet")
    return flat


def all_reports(delivered):
    lines = ST.current(delivered)
    return [sorted_rows(df) for df in (lines, R.monthly_sales_by_region(lines), ST.kpis(lines), ST.cleaning_audit(delivered))]


def test_micro_batches_and_restart(spark, feed_files, scratch):
    files = sorted(os.listdir(feed_files))
    assert len(files) >= 3
    landing, table, checkpoint = f"{scratch}/landing", f"{scratch}/delivered", f"{scratch}/checkpoint"
    os.makedirs(landing)
    for some in (files[: len(files) // 2], files[len(files) // 2:], []):  # the last run finds nothing new
        for f in some:
            shutil.copy(f"{feed_files}/{f}", f"{landing}/{f}")
        delivered = ST.run_feed_stream(ST.read_feed_stream(spark, landing, max_files_per_trigger=1), table, checkpoint)
    feed = jobs.feed(spark, data_dir("sf0.001"))
    assert delivered.count() == feed.count()
    assert all_reports(delivered) == all_reports(jobs.FD.delivered_lines(feed))
    audit = ST.cleaning_audit(delivered).first()
    assert audit.rows == audit.redelivered_rows + audit.invalid_messages + audit.superseded_messages + audit.current_lines
    assert audit.current_lines == ST.current(delivered).count()


def test_watermarked_months_match_batch_for_final_months(spark, scratch):
    folder = data_dir("sf0.001")
    out = run_watermarked(ST.read_feed_stream(spark, f"{folder}/order_line_feed.parquet"),
                          f"{scratch}/monthly", f"{scratch}/ck")
    got = sorted_rows(out)
    assert got, "some months must be final"
    messages = jobs.FD.feed_messages(jobs.feed(spark, folder)).where("is_valid")
    newest = messages.withColumn(
        "m", F.date_trunc("month", F.col("OrderDate").cast("timestamp"))).groupBy(
        "m", "OrderNumber", "OrderLineNumber", "ProductCode").agg(
        F.max_by(F.struct("Sales", "Country"), F.struct("arrived_at", "feed_id")).alias("v"))
    batch = newest.groupBy(F.year("m").alias("y"), F.month("m").alias("mo"),
                           F.col("v.Country").alias("c")).agg(
        F.round(F.sum(F.col("v.Sales").cast("decimal(28,8)")), 2).cast("double").alias("t"))
    expected = {(r.y, r.mo, r.c): r.t for r in batch.collect()}
    for y, m, c, t in got:
        assert expected[(y, m, c)] == pytest.approx(t)
    final_months = {(y, m) for y, m, _, _ in got}
    assert len(got) == sum(1 for k in expected if (k[0], k[1]) in final_months)


def test_watermarked_months_final_once_across_micro_batches(spark, feed_files, scratch):
    out = run_watermarked(ST.read_feed_stream(spark, feed_files, max_files_per_trigger=1),
                          f"{scratch}/monthly", f"{scratch}/ck")
    rows = out.collect()
    keys = [(r.SalesYear, r.SalesMonth, r.Country) for r in rows]
    assert rows and len(keys) == len(set(keys))
    assert all(r.TotalSales is not None and r.TotalSales >= 0 for r in rows)


def test_a_feed_folder_gives_the_same_as_one_file(spark, scratch):
    single = f"{data_dir('sf0.001')}/order_line_feed.parquet"
    folder = f"{scratch}/order_line_feed.parquet"
    spark.read.parquet(single).repartition(3).write.parquet(folder)
    found = []
    for i, path in enumerate((single, folder)):
        feed = ST.read_feed_stream(spark, path)
        found.append(all_reports(ST.run_feed_stream(feed, f"{scratch}/lines{i}", f"{scratch}/a{i}"))
                     + [sorted_rows(run_watermarked(feed, f"{scratch}/monthly{i}", f"{scratch}/b{i}"))])
    assert all(found[0]) and found[0] == found[1]


def test_reports_before_anything_has_arrived(spark, scratch):
    jobs.feed(spark, data_dir("sf0.001")).limit(0).write.parquet(f"{scratch}/feed")
    delivered = ST.run_feed_stream(ST.read_feed_stream(spark, f"{scratch}/feed"), f"{scratch}/lines", f"{scratch}/checkpoint")
    assert all_reports(delivered) == [[], [], [(None, None, 0, 0)], [(0, 0, 0, 0, 0)]]
