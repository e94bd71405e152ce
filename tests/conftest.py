import os
import tempfile

import pytest

from distrilake.session import local_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    root = tempfile.mkdtemp(prefix="distrilake-test-")
    session = local_session(
        "4",
        shuffle_partitions=8,
        **{
            "spark.distrilake.root": f"{root}/lake",
            "spark.checkpoint.dir": f"{root}/checkpoints",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> str:
    """A new folder for one test's files."""
    return tempfile.mkdtemp(prefix="distrilake-case-")
