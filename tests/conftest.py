import os
import tempfile

import pytest

from flatscope.session import build_session


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("flatscope-tests", master="local[8]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="flatscope-test-"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A new folder for one test's output."""
    return tempfile.mkdtemp(prefix="flatscope-out-")
