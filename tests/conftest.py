import os

import pytest

from tests.awkward import write_edge_case_dataset
from tests.builders import write_dataset
from tripwright import settings
from tripwright.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a large UTC offset to expose any dependence on the session time zone."""
    session = build_session(
        "tripwright-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-Xms3g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Create a session that forces the large-scale code paths on tiny inputs: slicing, salting and no broadcasts."""
    session = spark.newSession()
    session.conf.set(settings.HEAVY_ROWS_KEY, "2")
    session.conf.set(settings.PARALLELISM_KEY, "12")
    session.conf.set(settings.BROADCAST_BYTES_KEY, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


@pytest.fixture(scope="session")
def small_task_spark(spark):
    """Create a session that targets only 100 rows per sort task."""
    session = spark.newSession()
    session.conf.set("spark.tripwright.rowsPerTask", "100")
    return session


@pytest.fixture(params=["spark", "strained_spark"], ids=["plain", "strained"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Map each test dataset name to its directory."""
    data_root = os.environ.get("TEST_DATA_DIR")
    if not data_root:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return {
        "awkward": write_edge_case_dataset(tmp_path_factory.mktemp("awkward")),
        "empty": write_dataset(tmp_path_factory.mktemp("empty")),
        **{
            scale: f"{data_root}/{scale}"
            for scale in ("sf0.001", "sf0.01", "sf0.1", "odd")
        },
    }
