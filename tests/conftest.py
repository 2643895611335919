import os
import tempfile

import pytest

from leadspark.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="leadspark-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="leadspark-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(os.path.dirname(data_root.rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")
