"""Keep cleaned lines current from CSV export lines as they land.

Which line of a key survives depends on the lines alone, by the rule of batch cleaning. It does not
matter in which order or in which micro-batches they arrive, and a line that comes again changes
nothing. Malformed lines also go to a quarantine, and still count with what could be read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.plans.cleaning import clean_order_lines
from orderlens.sources.csv_lines import malformed_csv_lines, scan_csv_lines
from orderlens.sources.null_tokens import null_tokens
from orderlens.streaming.feed_stream import append_stream


def run_export_stream(stream: DataFrame, root: str, checkpoint: str) -> tuple[DataFrame, DataFrame]:
    """Take in everything the stream ``(file_name, line_number, line)`` has now, then stop.

    Returns the current cleaned lines and the quarantined ones. Parsed lines are kept in
    ``root``, so no file is parsed twice.
    """
    malformed = append_stream(malformed_csv_lines(stream), f"{root}/quarantine", f"{checkpoint}/quarantine")
    parsed = append_stream(scan_csv_lines(stream).drop("file_name", "line_number"), f"{root}/parsed", f"{checkpoint}/parsed")
    return clean_order_lines(null_tokens(parsed)), malformed
