"""Shared fixtures: one local Spark session and the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
Each session writes its lake under a fresh temporary folder, set as the
session's checkpoint folder.
"""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from hrlake.session import build_session

    scratch = tmp_path_factory.mktemp("lake")
    session = build_session(
        "local[4]", app_name="hrlake-tests", shuffle_partitions=8,
        extra={
            "spark.checkpoint.dir": str(scratch / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.sql.streaming.forceDeleteTempCheckpointLocation": "true",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture()
def lake(spark, tmp_path):
    """A lake of its own for one test."""
    from hrlake.sinks.lake import Lake

    return Lake(spark, str(tmp_path / "lake"), "t_" + tmp_path.name.replace("-", "_").lower()[:40])


def pytest_addoption(parser):
    parser.addoption("--scale", default="sf0.001", help="scale folder under TEST_DATA_DIR for table-driven tests")
