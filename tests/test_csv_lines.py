"""CSV export lines: parsing against a straightforward Python parser, and quarantine."""

import csv
import os
import re

import pytest
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from conftest import data_dir
from orderlens.schema import NULL_TOKENS, RAW_COLUMNS
from orderlens.sources.csv_lines import malformed_csv_lines, read_csv_exports, scan_csv_lines
from orderlens.sources.tables import read_table

LINES_SCHEMA = StructType([StructField("file_name", StringType(), False),
                           StructField("line_number", LongType(), False),
                           StructField("line", BinaryType(), False)])
HEADER = ",".join(c.raw_name for c in RAW_COLUMNS)
INT_RE = re.compile(r"[+-]?[0-9]+")
DOUBLE_RE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def expected_value(text, dtype):
    if text is None or text == "":
        return None
    if dtype == "integer":
        if INT_RE.fullmatch(text) and -2**31 <= int(text) < 2**31:
            return int(text)
        return None
    if dtype == "double":
        if DOUBLE_RE.fullmatch(text) or text == "NaN":
            return float(text)
        return None
    return text


def brute_force(rows):
    """Parse (file, number, bytes) lines with Python's csv module."""
    typed, bad = {}, {}
    for name, number, raw in rows:
        text = bytes(raw).decode("latin-1")
        if text.endswith("\r"):
            text = text[:-1]
        if number == 1 or text == "":
            continue
        fields = next(csv.reader([text]))
        values = []
        for i, spec in enumerate(RAW_COLUMNS):
            values.append(expected_value(fields[i] if i < len(fields) else None,
                                         spec.dtype.typeName()))
        typed[(name, number)] = tuple(values)
        if len(fields) != 25:
            bad[(name, number)] = "field_count"
        elif any(fields[i] != "" and fields[i] not in NULL_TOKENS and values[i] is None
                 for i, spec in enumerate(RAW_COLUMNS)
                 if spec.dtype.typeName() in ("integer", "double")):
            bad[(name, number)] = "bad_number"
    return typed, bad


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and a != a and b != b:
        return True
    return a == b


def lines_frame(spark, texts, encoding="latin-1", name="f.csv"):
    rows = [(name, i + 1, bytearray(t.encode(encoding))) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, LINES_SCHEMA), rows


def data_line(**over):
    fields = ["1", "10", "95.5", "1", "955", "2/5/2021 12:19", "Shipped", "1", "2", "2021",
              "Ships", "100", "S-1", "Acme", "555", "Road 1", "", "Town", "", "123", "USA",
              "NA", "Doe", "Jo", "Small"]
    for k, v in over.items():
        fields[[c.raw_name for c in RAW_COLUMNS].index(k)] = v
    return ",".join(fields)


def test_quotes_latin1_and_bad_numbers(spark):
    # made-up export lines covering quoting, encoding and number dirt
    texts = [HEADER + "\r",
             data_line(CUSTOMERNAME='"Café, Ltd"') + "\r",
             data_line(CUSTOMERNAME='"a ""q"" b"'),
             "",
             data_line(QUANTITYORDERED="x", SALES="NaN"),
             data_line(PRICEEACH='"1,5"', MSRP="12x"),
             data_line(ORDERNUMBER="n/a"),
             "1,2,3",
             data_line() + ",extra,extra",
             data_line(COUNTRY=" usa ")]
    df, rows = lines_frame(spark, texts)
    got = {(r[0], r[1]): tuple(r[2:]) for r in scan_csv_lines(df).collect()}
    typed, bad = brute_force(rows)
    assert set(got) == set(typed)
    for key, values in typed.items():
        assert all(same(a, b) for a, b in zip(got[key], values)), key
    names = [c.raw_name for c in RAW_COLUMNS]
    assert got[("f.csv", 2)][names.index("CUSTOMERNAME")] == "Café, Ltd"
    assert got[("f.csv", 3)][names.index("CUSTOMERNAME")] == 'a "q" b'
    assert got[("f.csv", 5)][names.index("QUANTITYORDERED")] is None
    assert got[("f.csv", 10)][names.index("COUNTRY")] == " usa "
    quarantined = {(r.file_name, r.line_number): r.reason
                   for r in malformed_csv_lines(df).collect()}
    assert quarantined == bad
    assert quarantined == {("f.csv", 5): "bad_number", ("f.csv", 6): "bad_number",
                           ("f.csv", 8): "field_count", ("f.csv", 9): "field_count"}


def test_utf8_written_file_decodes_as_two_characters(spark):
    df, _ = lines_frame(spark, [HEADER, data_line(CUSTOMERNAME="Café")], encoding="utf-8")
    (row,) = scan_csv_lines(df).collect()
    assert row.CUSTOMERNAME == "CafÃ©"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tables_match_brute_force(spark, scale):
    table = read_table(spark, data_dir(scale), "order_csv_lines")
    rows = [(r.file_name, r.line_number, r.line) for r in table.collect()]
    typed, bad = brute_force(rows)
    got = {(r[0], r[1]): tuple(r[2:]) for r in scan_csv_lines(table).collect()}
    assert set(got) == set(typed)
    for key, values in typed.items():
        assert all(same(a, b) for a, b in zip(got[key], values)), key
    quarantined = {(r.file_name, r.line_number): r.reason
                   for r in malformed_csv_lines(table).collect()}
    assert quarantined == bad


def test_file_reader_matches_line_parser(spark, scratch):
    """Export lines written back as Latin-1 files read the same through Spark's CSV scan."""
    table = read_table(spark, data_dir("sf0.001"), "order_csv_lines")
    rows = sorted((r.file_name, r.line_number, bytes(r.line)) for r in table.collect())
    files = {}
    for name, _, raw in rows:
        files.setdefault(name, []).append(raw)
    for i, (_, lines) in enumerate(sorted(files.items())):
        with open(os.path.join(scratch, f"export_{i}.csv"), "wb") as handle:
            handle.write(b"\n".join(lines) + b"\n")

    def rows_of(frame):
        return sorted(repr(tuple(r)) for r in frame.collect())

    assert rows_of(read_csv_exports(spark, scratch)) == rows_of(scan_csv_lines(table).drop("file_name", "line_number"))


def test_file_reader_ends_records_at_newlines_only(spark, scratch):
    # export lines made up for this test
    with open(os.path.join(scratch, "a.csv"), "wb") as handle:
        handle.write("\n".join(["header", data_line(CUSTOMERNAME='"Caf\xe9 \r ""A"""'), "", data_line() + "\r",
                                data_line(DEALSIZE='"open'), "rest"]).encode("latin-1"))
    rows = read_csv_exports(spark, scratch).collect()
    assert sorted((r["CUSTOMERNAME"] or "", r["DEALSIZE"] or "") for r in rows)[0] == ("", "")
    assert {r["DEALSIZE"] for r in rows} == {"Small", "open", None} and len(rows) == 4
    assert 'Caf\xe9 \r "A"' in {r["CUSTOMERNAME"] for r in rows}


@pytest.mark.parametrize("written, value", [
    ('"abc"def', "abcdef"), ('"a""b"', 'a"b'), ('""""', '"'), ('a"b', 'a"b'), ('""', None),
    ('"' + "x, " * 350_000 + '"', "x, " * 350_000), ('"' + 'y""' * 100_000 + '"', 'y"' * 100_000)],
    ids=["text after the quote", "doubled", "only a doubled one", "inside", "empty", "1 MB", "many doubled"])
def test_quoted_fields_of_any_kind_and_length(spark, written, value):
    # export lines made up for this test
    frame, _ = lines_frame(spark, ["header", data_line(CUSTOMERNAME=written)])
    row = scan_csv_lines(frame).first()
    assert (row["CUSTOMERNAME"], row["PHONE"], row["DEALSIZE"]) == (value, "555", "Small")


def test_unclosed_quote_runs_to_the_end_and_one_carriage_return_goes(spark):
    line = data_line(DEALSIZE='"a""b, c')
    frame, _ = lines_frame(spark, ["header", line, data_line() + "\r\r", data_line() + "\r"])
    assert [r["DEALSIZE"] for r in scan_csv_lines(frame).orderBy("line_number").collect()] == ['a"b, c', "Small\r", "Small"]
