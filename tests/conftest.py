import os
import tempfile

import pytest

from stockroom.session import build_session


def data_dir(scale: str) -> str:
    """The folder of one data set under ``TEST_DATA_DIR`` (no default)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (build_session("stockroom-tests", master="local[4]", shuffle_partitions=8))
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stockroom-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
