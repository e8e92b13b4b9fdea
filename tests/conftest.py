"""Shared fixtures for the Spark session and test data directories."""

import contextlib
import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from staylake import build_session
from tests.made_up import make_dirty_history, make_boundary_value_history, write_history


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    work_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(work_dir / "shared"),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    # Start Spark outside the repository so that, as on a cluster, tasks cannot import the library from the checkout.
    with contextlib.chdir(work_dir):
        session = build_session("tests", master="local[4]", settings=settings)
    with session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a function that overrides the session config for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A small sample of the marketplace data."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """A sample with enough calendar rows and reviews for model training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """A sample with enough listings for model training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A synthetic history with ties, duplicates, conflicting records and malformed values."""
    return write_history(
        tmp_path_factory.mktemp("awkward"), **make_dirty_history(seed=1)
    )


@pytest.fixture(scope="session")
def extreme_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A synthetic history with boundary values for IDs, numbers and dates."""
    return write_history(
        tmp_path_factory.mktemp("extreme"), **make_boundary_value_history()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A history with empty tables."""
    return write_history(tmp_path_factory.mktemp("empty"))
