import os
import tempfile

import pytest

from keyloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", extra={"spark.sql.shuffle.partitions": "4",
                                               "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    try:
        from keyloom.session import checkpoint_root
        checkpoint_root(session)
    except RuntimeError:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="keyloom-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    """Tables with nulls, repeated rows and repeated keys, next to the scale folders."""
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path
