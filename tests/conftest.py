import os
import tempfile

import pytest

from churnscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="churnscope-tests-")
    session = build_session("local[*]", "churnscope-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g", "spark.checkpoint.dir": scratch})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="churnscope-case-")
