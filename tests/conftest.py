"""Shared fixtures: one local Spark session and the table folders.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01, sf0.1 and
odd table sets; it must be set.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("shelfmark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


def rows_of(df, cols=None):
    """Sorted plain tuples of a DataFrame, for order-free comparison."""
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=null_first)


def null_first(row):
    return tuple((False, "") if v is None else (True, v) for v in row)
