"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from offerlens.session import build_session
from tests import odd_data

_SHORT_RUN_JVM = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession with a large UTC offset to catch time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.shuffle.partitions": "3",
            "spark.default.parallelism": "3",
            "spark.driver.memory": "4g",
            # Reduce compilation overhead, which dominates when running thousands of tiny jobs.
            "spark.driver.extraJavaOptions": _SHORT_RUN_JVM,
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    """Return the path to the sample dataset of about 90,000 offers."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the dataset sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    """Write a small dataset of edge cases and return its path."""
    return odd_data.write_dataset(tmp_path_factory.mktemp("odd"), odd_data.tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    """Write a dataset of empty tables and return its path."""
    return odd_data.write_dataset(tmp_path_factory.mktemp("empty"), {})
