import os
import tempfile

import pytest

from shoplens.session import build_session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="shoplens-tests")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shoplens-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
