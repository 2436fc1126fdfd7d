from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tests.fixtures import edge_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="jobledger-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("jobledger-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def edge(spark):
    return edge_tables(spark)


@pytest.fixture(scope="session")
def edge_repeated(spark):
    return edge_tables(spark, with_repeats=True)
