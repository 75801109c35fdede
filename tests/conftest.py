import os

import pytest

from tidewater.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("tidewater-tests", master="local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(data_root):
    return os.path.join(data_root, "sf0.001")
