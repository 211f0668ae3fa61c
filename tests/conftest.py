import os
import tempfile

import pytest

from sievecraft.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", **{"spark.sql.shuffle.partitions": "8"})
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sievecraft-tests-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(params=["sf0.01", "odd"])
def base_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture
def tmp_out():
    return tempfile.mkdtemp(prefix="sievecraft-out-")
