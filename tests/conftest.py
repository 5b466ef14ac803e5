import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from frostline.session import build_session


def _session(name, **conf):
    """A local session; a work folder of our own is set only when the defaults name none."""
    session = build_session(name, master="local[4]", **conf)
    if session.sparkContext.getConf().get("spark.checkpoint.dir", None) is None:
        session.stop()
        conf["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="frostline-tests-")
        session = build_session(name, master="local[4]", **conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark():
    session = _session(
        "frostline-tests", **{"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "6g"}
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")
