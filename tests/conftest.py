"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from studylake.session import build_session
from studylake.sources.lake import Lake
from studylake.sources.tables import scan_bronze_folder
from tests.dirty_trial import write_dirty_trial
from tests.support import overriding


def data_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Retain recent stage metrics for `count_rows_read`; the Spark UI itself stays disabled.
        "spark.ui.retainedStages": "100000",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(base_dir / "shared"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def dirty_data(tmp_path_factory) -> str:
    return write_dirty_trial(tmp_path_factory.mktemp("dirty"), seed=1)


@pytest.fixture(scope="session")
def dirty_bronze(spark, dirty_data):
    return scan_bronze_folder(spark, dirty_data)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    with ExitStack() as stack:
        yield lambda conf: stack.enter_context(overriding(spark, conf))
