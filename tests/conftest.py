from __future__ import annotations

import os
import tempfile

import pytest

from fleetsurge.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="fleetsurge-tests-")
    session = build_session(master="local[4]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": checkpoints,
                                   "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")
