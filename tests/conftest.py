"""Shared fixtures for Spark sessions and data directories."""

import os
from pathlib import Path

import pytest

from ordertide.session import build_session
from ordertide.sources.lake import Lake
from tests.odd_shop import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    configs = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "2",
        # Results must not depend on the session time zone, so use one with a fractional UTC offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[4]", configs)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def big_data_spark(spark):
    """Return a session that simulates large tables by disabling auto-broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd_shop"))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))
