import os

import pytest

from fixturehouse import session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = session.build("local[4]", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s


@pytest.fixture(scope="session")
def test_data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(test_data_dir):
    return os.path.join(test_data_dir, "sf0.001")


@pytest.fixture(scope="session")
def sf01(test_data_dir):
    return os.path.join(test_data_dir, "sf0.01")
