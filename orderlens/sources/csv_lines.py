"""Raw CSV exports: typed order lines from text lines, and quarantine of bad lines.

Two entry points:

* ``read_csv_exports`` reads a folder of export files under the fixed 25-column
  schema (Latin-1, header skipped, no inference).
* ``scan_csv_lines`` parses a table of already-split physical lines
  (file_name, line_number, line bytes), which keeps each row's origin for
  auditing and lets malformed lines be reported with their position.

Parsing is built from JVM string functions, so it stays inside generated code
and splits across any number of tasks; no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.schema import DOUBLE, INT, NULL_TOKENS, RAW_COLUMNS

ENCODING = "ISO-8859-1"

# One field, preceded by its separator: a quoted text if it starts with a quote
# (doubled quotes inside; unclosed, it runs to the end of the line), then anything
# up to the next comma. The line gets a leading comma so that every field, the first
# included, starts at a separator. No part ever gives back what it took, so a line
# is split in one pass however long its fields are.
FIELD = r',((?:"[^"]*+(?:""[^"]*+)*+(?:"|\z))?+[^,]*+)'
INT_TEXT = r"^[+-]?[0-9]+\z"
DOUBLE_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
FIELD_COUNT = len(RAW_COLUMNS)
# Options by which Spark's CSV reader, which knows where a file starts, hands over whole lines:
# separator and quotes are code points that no text holds.
WHOLE_LINES = {"header": True, "lineSep": "\n", "sep": "\ufdd0", "quote": "\ufdd1", "escape": "\ufdd2",
               "maxCharsPerColumn": -1, "recursiveFileLookup": True}


def read_csv_exports(spark: SparkSession, path: str, encoding: str = ENCODING) -> DataFrame:
    """Typed raw order lines of all export files under ``path``, parsed as by ``scan_csv_lines``.

    A newline always ends a record, so a large file is read by many tasks. The first line of
    each file is its header. Empty lines, and those of nothing but white space, give no row.
    """
    lines = (spark.read.schema("line string").options(**WHOLE_LINES)
             .option("encoding", encoding).csv(path))
    text = F.regexp_replace("line", r"\r\z", "")
    return _fields(lines.select(text.alias("line_text")), []).select(*_typed_columns())


def decode_lines(lines: DataFrame, encoding: str = ENCODING) -> DataFrame:
    """file_name, line_number and line_text (decoded, final carriage return removed)."""
    text = F.regexp_replace(F.decode(F.col("line"), encoding), r"\r\z", "")
    return lines.select("file_name", "line_number", text.alias("line_text"))


def _unquote(field: Column) -> Column:
    """A quoted field without its quotes, a doubled one inside as one; text after the closing quote stays."""
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field)), '"("?)', "$1")
    return F.when(field.startswith('"'), inner).otherwise(field)


def split_fields(text: Column) -> Column:
    """Array of the raw field texts of one CSV line, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), 1)


def field(fields: Column, position: int) -> Column:
    """Unquoted text of the field at ``position`` (from 1); NULL past the last field."""
    return _unquote(F.try_element_at(fields, F.lit(position)))


def _typed(value: Column, dtype) -> Column:
    if dtype == INT:
        return F.when(value.rlike(INT_TEXT), value.try_cast("int"))
    if dtype == DOUBLE:
        return F.when(value.rlike(DOUBLE_TEXT) | (value == "NaN"), value.try_cast("double"))
    return value


def _fields(lines: DataFrame, keep: list[str]) -> DataFrame:
    """The 25 unquoted field texts (f1..f25) and field count of every ``line_text`` that isn't empty.

    The fields are computed in a projection of their own, so each is evaluated
    once per line however often the typing step refers to it.
    """
    parsed = lines.where(F.col("line_text") != "").withColumn("__fields", split_fields(F.col("line_text")))
    return parsed.select(*keep, F.size("__fields").alias("__count"),
                         *[field(F.col("__fields"), i).alias(f"f{i}")
                           for i in range(1, FIELD_COUNT + 1)])


def _typed_columns() -> list[Column]:
    """The raw columns from the field texts; an empty or unreadable field is NULL."""
    return [_typed(F.when(F.col(f"f{i}") != "", F.col(f"f{i}")), spec.dtype).alias(spec.raw_name)
            for i, spec in enumerate(RAW_COLUMNS, start=1)]


def _data_lines(lines: DataFrame, encoding: str) -> DataFrame:
    """Data lines with their fields and origin."""
    return _fields(decode_lines(lines, encoding).where(F.col("line_number") != 1),
                   ["file_name", "line_number", "line_text"])


def scan_csv_lines(lines: DataFrame, encoding: str = ENCODING) -> DataFrame:
    """Typed raw order lines, one per data line, with file_name and line_number.

    Header lines (line 1) and empty lines are skipped. Fields map by position;
    extra fields are ignored and missing ones are NULL. An empty field, or one that
    is not a valid value of its column's type, is NULL. Text is kept as is.
    """
    return _data_lines(lines, encoding).select("file_name", "line_number", *_typed_columns())


def malformed_csv_lines(lines: DataFrame, encoding: str = ENCODING,
                        tokens=NULL_TOKENS) -> DataFrame:
    """Data lines that do not parse cleanly: file_name, line_number, reason, line_text.

    ``field_count`` when a line does not have exactly 25 fields; otherwise
    ``bad_number`` when a numeric field is non-empty, not a missing-value token,
    and not a valid number of its column's type.
    """
    parsed = _data_lines(lines, encoding)
    bad = []
    for i, spec in enumerate(RAW_COLUMNS, start=1):
        if spec.dtype not in (INT, DOUBLE):
            continue
        v = F.col(f"f{i}")
        bad.append(F.coalesce((v != "") & ~v.isin(list(tokens)) & _typed(v, spec.dtype).isNull(),
                              F.lit(False)))
    reason = (F.when(F.col("__count") != FIELD_COUNT, F.lit("field_count"))
              .when(F.greatest(*bad), F.lit("bad_number")))
    return (parsed.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("file_name", "line_number", "reason", "line_text"))
