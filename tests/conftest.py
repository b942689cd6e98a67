import os

import pytest

from tidewater.session import build_session


def data_root() -> str:
    """Folder holding the sample warehouse extracts sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("tidewater-tests", master="local[8]", shuffle_partitions=8,
                            conf={"spark.driver.memory": "8g", "spark.sql.ansi.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")
