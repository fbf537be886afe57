"""Shared pytest fixtures for the Spark session and test data folders."""

import os
import uuid

import pytest

from dockpulse.session import build_session
from dockpulse.storage.catalog import create_database
from tests import awkward
from tests.rows import write_data_folder

JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "2g",
            # The suite runs thousands of tiny jobs, so use low-overhead JIT and GC settings.
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test with an unusual one.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir():
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def database(spark, tmp_path):
    name = f"test_{uuid.uuid4().hex}"
    create_database(spark, name, str(tmp_path / "database"))
    return name


@pytest.fixture
def settings(spark):
    """Override session settings for one test and restore them afterwards."""
    original_values = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    """Disable automatic broadcast joins and partition coalescing to mimic plans for large data."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
