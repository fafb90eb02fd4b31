"""Read stored reports back with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from orderlens.schema import REPORT_SCHEMAS

# Folder columns that each partitioned report gains when written as Parquet.
PARTITION_COLUMNS = {
    "sales_above_threshold": ("year", "month"),
    "monthly_sales_by_region": (),
}


def stored_schema(name: str) -> StructType:
    """Schema of a report as stored in Parquet, folder columns included."""
    extra = [StructField(c, IntegerType(), True) for c in PARTITION_COLUMNS.get(name, ())]
    return StructType(REPORT_SCHEMAS[name].fields + extra)


def report_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}"


def scan_report(spark: SparkSession, base: str, name: str,
                with_partitions: bool = False) -> DataFrame:
    """A report stored under ``base/name`` as Parquet, columns in report order.

    The schema is given, not inferred: folder values such as ``SalesMonth=1`` come
    back as ints, and an empty report reads as no rows instead of failing.
    Filters on the folder columns prune partitions.
    """
    schema = stored_schema(name)
    df = spark.read.schema(schema).parquet(report_path(base, name))
    cols = [f.name for f in (schema.fields if with_partitions else REPORT_SCHEMAS[name].fields)]
    return df.select(*cols)


def scan_report_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """A report stored as a catalog table, columns in report order."""
    cols = [f.name for f in REPORT_SCHEMAS[name].fields]
    return spark.table(f"{database}.{name}").select(*cols)
