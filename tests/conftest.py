import os
import tempfile

import pytest

from heatsheet.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ck = tempfile.mkdtemp(prefix="heatsheet-tests-")
    session = build_session(
        "local[8]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.checkpoint.dir": ck,
        },
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(ck)
    yield session


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(DATA_ROOT, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid():
    return os.path.join(DATA_ROOT, "sf0.01")
