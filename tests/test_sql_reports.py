"""SQL reports bind their parameters and agree with the DataFrame reports row by row."""

import pytest

from conftest import data_dir
from orderlens import jobs
from orderlens.plans.report_set import build_reports
from orderlens.plans.sql_reports import sql_reports, statement
from orderlens.schema import REPORT_NAMES


@pytest.mark.parametrize("params", [
    {},
    {"threshold": 100000.0, "k": 3, "min_discount": 0.2, "min_profit": 1.0e6},
])
def test_sql_equals_dataframe_reports(spark, params):
    lines = jobs.lines(spark, data_dir("sf0.001")).cache()
    try:
        from_sql = sql_reports(spark, lines, view="sales_data_cleaned", **params)
        from_df = build_reports(lines, **params)
        for name in REPORT_NAMES:
            assert [tuple(r) for r in from_sql[name].collect()] == \
                [tuple(r) for r in from_df[name].collect()], name
    finally:
        lines.unpersist()


def test_statements_use_markers_not_values():
    for name in REPORT_NAMES:
        text = statement(name)
        assert "IDENTIFIER(:view)" in text
        assert "5000" not in text and "0.10" not in text


def test_no_view_is_left_behind(spark):
    lines = jobs.lines(spark, data_dir("sf0.001"))
    before = {t.name for t in spark.catalog.listTables()}
    reports = sql_reports(spark, lines, view="named_for_a_moment")
    assert {t.name for t in spark.catalog.listTables()} == before
    assert reports["profitable_categories"].count() > 0
