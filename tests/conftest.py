"""Shared Spark session and feed fixtures."""

import os
from pathlib import Path

import pytest

from quartermark import Warehouse, build_session
from quartermark.operators.ranking import GROUP_ROWS_SETTING
from tests.markets import generate_adversarial_feeds, write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session(local_cores=4, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if not (path := os.environ.get("TEST_DATA_DIR")):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(path)


@pytest.fixture(scope="session")
def sample(data_dir) -> Path:
    """A sample dataset of about 160 securities."""
    return data_dir / "sf0.01"


@pytest.fixture(scope="session")
def hostile(tmp_path_factory) -> Path:
    """A small adversarial dataset made up mostly of edge cases."""
    return write_feeds(
        tmp_path_factory.mktemp("hostile"), generate_adversarial_feeds(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    """A dataset in which every feed is empty."""
    return write_feeds(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def sliced_ranking(configure):
    """Force sliced ranking for all but tiny groups and disable AQE partition coalescing."""
    configure(
        {
            GROUP_ROWS_SETTING: 6,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
