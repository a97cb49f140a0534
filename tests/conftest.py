"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tidegauge.session import build_session
from tidegauge.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    # Use a time zone other than UTC or Tokyo to expose any dependence on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
    }
    # Allow one retry per task, since failed tasks are retried on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")
