"""Shared Spark session and test data directory fixtures."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallystar.operators.joins import SMALL_TABLE_SETTING
from tallystar.session import build_session
from tests.awkward import edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a session that treats every table as too large to broadcast, to exercise cluster-scale plans."""
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def pool():
    """Provide a thread pool to run a module's jobs concurrently, since a single small job leaves most cores idle."""
    executor = ThreadPoolExecutor(min(os.cpu_count(), 8))
    yield executor
    executor.shutdown(cancel_futures=True)
