import os
import tempfile

import pytest

from fundweave.session import build_session


REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
os.environ["PYTHONPATH"] = os.pathsep.join(
    p for p in (REPO, os.environ.get("PYTHONPATH", "")) if p)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="fundweave-tests-")
    session = build_session(
        "fundweave-tests", master="local[8]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": folder, "spark.sql.warehouse.dir": f"{folder}/warehouse",
               "spark.driver.memory": "8g", "fundweave.as_of": "2026-07-01"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip(f"no odd tables under {data_root()}")
    return folder


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="fundweave-case-")
