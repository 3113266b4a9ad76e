"""Shared fixtures."""

import os
from pathlib import Path

import pytest

from tests import awkward
from tidemark.session import build_session
from tidemark.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone where DST starts on 2024-03-10, a date in the test data."""
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_datasets(
        tmp_path_factory.mktemp("awkward"), awkward.generate_datasets()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    empty_datasets = {name: [] for name in awkward.generate_datasets()}
    return awkward.write_datasets(tmp_path_factory.mktemp("empty"), empty_datasets)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.for_trial(spark)
