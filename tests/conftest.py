import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from tablefeed.session import build_session
    scratch = tempfile.mkdtemp(prefix="tablefeed-test-")
    session = build_session(
        "tablefeed-tests", master="local[8]", shuffle_partitions=8,
        extra={"spark.sql.warehouse.dir": f"{scratch}/warehouse",
               "spark.checkpoint.dir": f"{scratch}/checkpoints",
               "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
