import os
from pathlib import Path

import pytest

from playlake.operators.joins import BROADCAST_LIMIT_KEY
from playlake.plans.lake import Lake
from playlake.registry import QUERIES
from playlake.session import create_session
from tests.archives import write_archive, write_edge_case_archive, write_raw_zone
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.worked import CATALOG


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        # Results must not depend on the time zone, so use one with a large, fractional UTC offset and DST.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def without_broadcasts(spark):
    """Create a session with broadcast joins disabled, so that every join uses the strategy it would at scale."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_KEY, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def unbroadcast_spark(spark):
    return without_broadcasts(spark)


@pytest.fixture(scope="session")
def skew_sensitive_spark(spark):
    """Return a session with the AQE partition size and skew threshold lowered to 20 KB."""
    session = without_broadcasts(spark)
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def raw(tmp_path):
    """Create a raw zone with two songs and two daily log files containing three plays and one malformed line."""
    return write_raw_zone(tmp_path / "raw")


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a named query on the given log rows and the test catalog, and checks its result."""

    def assert_query_result(
        name: str, log: list[dict], expected: list[tuple], **tables: list
    ) -> None:
        archive = write_archive(
            tmp_path, **{"song_records": CATALOG, "log_events": log, **tables}
        )
        assert_same_rows(to_sorted_tuples(QUERIES[name](spark, archive)), expected)

    return assert_query_result


@pytest.fixture(scope="session")
def test_data():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_archive(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def large_archive(test_data):
    return str(test_data / "sf0.1")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory):
    return write_edge_case_archive(tmp_path_factory.mktemp("awkward"), seed=7)


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"))
