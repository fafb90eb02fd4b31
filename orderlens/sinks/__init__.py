"""Writers for reports: catalog tables, Parquet folders and JSON Lines.

Every writer replaces what was there (no appends) and lets write errors
propagate, so a failed store fails the run.
"""

from orderlens.sinks.writers import (
    json_records,
    store_reports_parquet,
    write_json_lines,
    write_parquet_by_date,
    write_parquet_by_period,
    write_parquet_flat,
    register_tables,
)

__all__ = [
    "json_records", "store_reports_parquet", "write_json_lines", "write_parquet_by_date",
    "write_parquet_by_period", "write_parquet_flat", "register_tables",
]
