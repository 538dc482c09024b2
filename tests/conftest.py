import os
import tempfile
import time

import pytest

from clickscope.sparkenv import build_session

# Collected timestamps are rendered in the process's zone; keep it UTC like the data.
os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.driver.memory": "4g"}
    # Tests run on one machine, so a local folder stands in for the shared one.
    extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="clickscope-ckpt-")
    session = build_session("clickscope-tests", master="local[4]", shuffle_partitions=4, extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")
