"""Export lines taken in as a stream give what cleaning them all at once gives."""

from conftest import data_dir
from orderlens import jobs
from orderlens.plans.cleaning import clean_order_lines
from orderlens.sources.csv_lines import malformed_csv_lines
from orderlens.sources.null_tokens import null_tokens
from orderlens.sources.tables import CSV_LINES_SCHEMA, read_table
from orderlens.streaming.export_stream import run_export_stream
from orderlens.streaming.feed_stream import read_feed_stream


def rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_lines_in_any_order_and_again_give_the_batch_result(spark, scratch):
    table = read_table(spark, data_dir("odd"), "order_csv_lines")
    landing = f"{scratch}/landing"

    def land(part):
        part.coalesce(1).write.mode("append").parquet(landing)
        stream = read_feed_stream(spark, landing, 1, CSV_LINES_SCHEMA)
        return run_export_stream(stream, f"{scratch}/store", f"{scratch}/checkpoint")

    land(table.where("line_number % 3 = 2"))
    land(table.where("line_number % 3 = 0").unionByName(table.where("line_number % 6 = 2")))
    current, malformed = land(table.where("line_number % 3 = 1"))
    lines = jobs.csv_scan_typed(spark, data_dir("odd")).drop("file_name", "line_number")
    assert rows(current) == rows(clean_order_lines(null_tokens(lines)))
    assert rows(malformed.distinct()) == rows(malformed_csv_lines(table))
    assert rows(jobs.streaming_export_files(spark, data_dir("odd"))) == rows(current)
