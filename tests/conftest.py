import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("earshot-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="earshot-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def listens_df(spark, rows):
    """Play-log rows given as (user_id, artist) or full six-tuples."""
    from earshot.sources.tables import LISTENS_SCHEMA

    full = [r if len(r) == 6 else (r[0], None, None, r[1], None, None) for r in rows]
    return spark.createDataFrame(full, LISTENS_SCHEMA)


def lines_df(spark, lines, file="f1"):
    return spark.createDataFrame([(file, i + 1, s) for i, s in enumerate(lines)], "file string, line_no bigint, line string")
