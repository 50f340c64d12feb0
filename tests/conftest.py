import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from sprocket.session import local_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd data sets."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="sprocket-tests-", dir="/tmp")
    session = local_session(
        app_name="sprocket-tests",
        shuffle_partitions=8,
        checkpoint_dir=f"{scratch}/checkpoints",
        extra_conf={"spark.sql.warehouse.dir": f"{scratch}/warehouse"},
    )
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="sprocket-case-", dir="/tmp")
