"""Tables with absent columns, and the mean discount over the reports."""

import pytest

from conftest import data_dir
from orderlens import jobs
from orderlens.operators.dashboard import kpi_avg_discount


@pytest.mark.parametrize("job", ["cast_and_rename", "clean_order_lines"])
def test_an_absent_required_column_is_named(spark, scratch, job):
    lines = jobs.raw_lines(spark, data_dir("sf0.001"))
    lines.drop("MSRP").write.parquet(f"{scratch}/order_lines_raw.parquet")
    with pytest.raises(ValueError, match="MSRP"):
        getattr(jobs, job)(spark, scratch)


def test_an_absent_optional_column_is_null(spark, scratch):
    lines = jobs.raw_lines(spark, data_dir("sf0.001"))
    lines.drop("PHONE").limit(5).write.parquet(f"{scratch}/order_lines_raw.parquet")
    assert {r[0] for r in jobs.cast_and_rename(spark, scratch).select("Phone").collect()} == {None}


def test_mean_discount_is_not_rounded(spark):
    averages = spark.createDataFrame([("a", 0.1), ("b", 0.1), ("c", 0.2)], "ProductLine string, AverageDiscount double")
    assert kpi_avg_discount(averages).first()[0] == 0.4 / 3
