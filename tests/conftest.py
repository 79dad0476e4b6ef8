"""Shared pytest fixtures for the Spark session and sample data."""

import os

import pytest

from terracelake.session import get_session

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with daylight saving; results must not depend on the time zone."""
    session = get_session(
        {
            "spark.master": "local[4]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def warehouse_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    overridden_keys = []

    def set_conf(key: str, value: str) -> None:
        spark.conf.set(key, value)
        overridden_keys.append(key)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_partitions(configure):
    """Disable adaptive partition coalescing so that even small inputs span several shuffle partitions."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def cluster_scale(configure):
    """Lower Spark's size thresholds so that small inputs get the same query plans as large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
