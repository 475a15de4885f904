import os
import tempfile

import pytest

from marketroad.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="marketroad-tests")
    # Tests run on one machine: a fresh local folder serves as the shared folder.
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 tables")
    return root


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-")
