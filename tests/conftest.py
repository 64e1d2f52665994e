import os
import tempfile

import pytest

from velotrace.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="velotrace-test-")
    session = build_session(
        "local[*]",
        **{"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": scratch,
           "spark.driver.memory": "8g", "spark.sql.warehouse.dir": f"{scratch}/warehouse"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
