"""Shared fixtures: one Spark session and two sets of export tables."""

import os
from pathlib import Path

import pytest

from ledgerlift.session import build_session
from tests.exports import write_fuzzed_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Return the directory of the smallest sample export."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def unruly_dir(tmp_path_factory) -> str:
    """Return the directory of a fuzzed export in which nearly every row is an edge case."""
    return write_fuzzed_export(tmp_path_factory.mktemp("unruly"), seed=1)
