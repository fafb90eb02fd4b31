import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from orderlens.schema import RAW_COLUMNS, RAW_SCHEMA

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderlens-test-"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="orderlens-case-")


def raw_row(**values):
    """A raw order line with every unnamed column set to a plain constant."""
    row = []
    for spec in RAW_COLUMNS:
        if spec.raw_name in values:
            row.append(values[spec.raw_name])
        elif spec.dtype.typeName() == "integer":
            row.append(1)
        elif spec.dtype.typeName() == "double":
            row.append(1.0)
        else:
            row.append("x")
    return tuple(row)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)
