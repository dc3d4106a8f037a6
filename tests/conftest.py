import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from itemwise.session import build_session
    scratch = tempfile.mkdtemp(prefix="run-tests-", dir="/tmp")
    session = build_session("local[*]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": scratch,
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-case-", dir="/tmp")
