import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from estrella.session import build_session

    scratch = tempfile.mkdtemp(prefix="estrella-tests-")
    session = build_session(
        "estrella-tests", master="local[8]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
              "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
              "spark.ui.showConsoleProgress": "false",
              "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="estrella-run-")
