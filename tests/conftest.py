import os
import tempfile

import pytest

from gatewaylens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "gatewaylens-tests", master="local[4]",
        settings={"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false",
                  "spark.sql.adaptive.coalescePartitions.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gatewaylens-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
