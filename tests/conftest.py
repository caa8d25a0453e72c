"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tests.inputs import write_inputs
from tillroll.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tillroll-tests",
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Results must not depend on the time zone, so use one with daylight saving time.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """Return the path to the sample dataset with about 15,000 line items."""
    return str(data_dir / "sf0.01")


@pytest.fixture
def inputs(tmp_path_factory):
    """Return a factory that writes rows to a new source directory; omitted tables are empty."""
    return lambda **tables: write_inputs(tmp_path_factory.mktemp("inputs"), **tables)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
