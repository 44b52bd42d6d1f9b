"""Shared fixtures for the Spark session and data folders."""

import os

import pytest

from channelmill.session import start_session
from tests import samples
from tests.odd_world import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start a session in a time zone with daylight saving, to catch results that depend on the time zone."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("channelmill-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so that groups span partitions even for tiny inputs."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_folder():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_folder():
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return samples.write_folder(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return samples.write_folder(tmp_path_factory.mktemp("empty"))
