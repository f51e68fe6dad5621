import os
import tempfile

import pytest

from tablelens.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="tablelens-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tablelens-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    odd = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    candidate = scale_dir("odd")
    return candidate if os.path.isdir(candidate) else odd
