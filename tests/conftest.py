import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from clickbeam.session import build_session

    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = build_session(
        master="local[*]", app_name="clickbeam-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": str(checkpoints),
               "spark.driver.memory": "6g",
               "spark.sql.autoBroadcastJoinThreshold": str(10 * 1024 * 1024)})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
