"""Shared Spark session and table folders for the tests.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="rightsize-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("rightsize-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    # Every test session writes its tables to its own folder, so no run reuses
    # another run's trained bundle; the shared checkpoint folder is only set
    # when the cluster names none.
    session.conf.set("spark.rightsize.outputDir", os.path.join(scratch, "out"))
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "ckpt"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")
