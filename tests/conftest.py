"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from callcast.functions import clock
from callcast.runtime import build_session, default_settings
from callcast.sources.warehouse import Warehouse
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Use all cores, and retry a failed task once to mimic a cluster.
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+DisableExplicitGC",
            # Skip checksum files, since the tests write thousands of tiny files.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            # The same plans run on several datasets, so keep their generated code cached.
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # UTC+05:30, so any dependence on the session time zone shows up in hours and dates.
            "spark.sql.session.timeZone": "Asia/Kolkata",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", autouse=True)
def stopped_clock():
    """Freeze the clock on the sample data's last load date for all tests."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(
            clock,
            "time",
            lambda: made_up.to_epoch_ms(f"{made_up.LAST_LOAD} 20:00") / 1000,
        )
        yield


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins to exercise the code paths for large lookup tables."""
    with default_settings(
        spark,
        {
            "spark.callcast.broadcastRows": "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return made_up.append_to_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.append_to_tables(
        tmp_path_factory.mktemp("empty"), **made_up.make_empty_tables()
    )


@pytest.fixture
def data_dir(request) -> str:
    """Return the data directory for an indirect parameter: 'small', 'medium', 'large', 'awkward' or 'empty'."""
    return request.getfixturevalue(f"{request.param}_dir")
