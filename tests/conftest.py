import os
import tempfile

import pytest

from cartwheel.session import local_session

RAW_TABLES = ("aisles", "products", "customer_orders", "order_products", "shop_events",
              "app_events", "rec_requests")


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sf* test tables")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = local_session(8, 8, extra={"spark.checkpoint.dir": checkpoints})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoints)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def roots():
    base = data_dir()
    return {name: f"{base}/{name}" for name in ("sf0.001", "sf0.01", "sf0.1", "odd")}
