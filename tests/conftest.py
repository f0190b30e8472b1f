import os
import tempfile

import pytest

from meltline.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="meltline-tests", **{"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="meltline-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()


@pytest.fixture(scope="session")
def sf001(root) -> str:
    return os.path.join(root, "sf0.01")


@pytest.fixture(scope="session")
def odd(root) -> str:
    return os.path.join(root, "odd")
