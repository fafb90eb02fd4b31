"""Answers to logged requests for the monthly report."""

import pytest

from orderlens.operators.requests import answer_monthly_sales_requests
from orderlens.schema import REPORT_SCHEMAS
from orderlens.sources.tables import REQUESTS_SCHEMA


@pytest.fixture(scope="module")
def answers(spark):
    # report and requests made up for this test; one request is logged twice
    monthly = spark.createDataFrame([(2021, 1, "France", 1.5), (2021, 1, "Spain", 2.0), (2021, 2, "France", 4.0), (2021, 2, "", 8.0)],
                                    REPORT_SCHEMAS["monthly_sales_by_region"])
    asked = [(1, None), (2, "All Countries"), (3, "France"), (3, "France"), (4, "france"), (5, "")]
    requests = [(i, None, "/api/monthly_sales", country) for i, country in asked] + [(6, None, "/api/kpis", None), (7, None, None, None)]
    return answer_monthly_sales_requests(spark.createDataFrame(requests, REQUESTS_SCHEMA), monthly)


def test_each_request_gets_its_series(answers):
    france = [(3, 2021, 1, "France", 1.5), (3, 2021, 2, "France", 4.0)]
    assert sorted(tuple(r) for r in answers.collect()) == [
        (1, 2021, 1, "France", 1.5), (1, 2021, 1, "Spain", 2.0), (1, 2021, 2, "", 8.0), (1, 2021, 2, "France", 4.0),
        (2, 2021, 1, "All Countries", 3.5), (2, 2021, 2, "All Countries", 12.0),
        *sorted(france * 2), (5, 2021, 2, "", 8.0)]


def test_requests_are_answered_where_they_are_read(answers):
    text = answers._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
