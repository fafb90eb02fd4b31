"""Date parsing, money sums and display labels."""

import datetime

import pytest

from orderlens.functions import (
    currency_label,
    grouped_count,
    millions_label,
    parse_order_date,
    percent_label,
    percent_text,
    short_label,
)
from orderlens.functions.money import money_sum
from orderlens.sources.null_tokens import null_tokens
from orderlens.schema import NULL_TOKENS


def one_column(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


@pytest.mark.parametrize("text,expected", [
    ("02/04/2003 09:05", datetime.date(2003, 2, 4)),
    ("2/29/2004 23:59", datetime.date(2004, 2, 29)),
    ("1/6/2003 0:00", datetime.date(2003, 1, 6)),
    ("2/24/2003", None), ("2/24/2003 0:00:00", None), ("2/4/03 0:00", None),
    ("2/4/2003 24:00", None), (" 2/4/2003 0:00", None), ("2/4/2003 0:00 ", None),
    ("2/30/2003 0:00", None), ("2003-02-04", None), ("012/4/2003 0:00", None),
    ("not a date", None), (None, None),
])
def test_parse_order_date(spark, text, expected):
    (row,) = one_column(spark, [text], "string").select(parse_order_date("v")).collect()
    assert row[0] == expected


def test_money_sum_rounds_half_up_after_exact_sum(spark):
    df = one_column(spark, [0.005, 0.005, 0.005, 1.0049999999], "double")
    (row,) = df.agg(money_sum("v")).collect()
    assert row[0] == pytest.approx(1.02)


def test_labels(spark):
    df = spark.createDataFrame(
        [(250_000.0, 0.129, 3644513, "Jouets et Modèles Réduits", 0.0667, 5000.125),
         (0.0, None, 0, "A twenty-char name!!", 0.0, 6000.0),
         (None, 0.0, 12, "short", 1.0, 1234567.891)],
        "s double, d double, n long, name string, disc double, sales double")
    got = df.select(millions_label("s"), percent_label("d"), grouped_count("n"),
                    short_label("name"), percent_text("disc"), currency_label("sales")).collect()
    assert [tuple(r) for r in got] == [
        ("0.2M", "12.9%", "3,644,513", "Jouets et Modèles Ré...", "6.67", "$5,000.13"),
        ("N/A", "N/A", "0", "A twenty-char name!!", "0.00", "$6,000.00"),
        ("N/A", "N/A", "12", "short", "100.00", "$1,234,567.89"),
    ]


def test_null_tokens(spark):
    df = spark.createDataFrame([(t, float("nan")) for t in NULL_TOKENS]
                               + [(" NA", 1.0), ("na", 2.0)], "t string, d double")
    got = [tuple(r) for r in null_tokens(df).collect()]
    assert got[:len(NULL_TOKENS)] == [(None, None)] * len(NULL_TOKENS)
    assert got[len(NULL_TOKENS):] == [(" NA", 1.0), ("na", 2.0)]
