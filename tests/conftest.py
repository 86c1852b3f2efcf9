import os
import tempfile
import time

import pytest

from tidemark.session import build_session


def pytest_configure(config):
    # Timestamps come back as naive datetimes in the process time zone; pin it to UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8,
                            checkpoint_dir=tempfile.mkdtemp(prefix="tidemark-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """Tables with nulls, repeated rows and repeated keys when present, else the smallest scale."""
    for path in (os.path.join(data_root, "odd"),
                 os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")):
        if os.path.isdir(path):
            return path
    return os.path.join(data_root, "sf0.001")
