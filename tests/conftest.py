"""Shared SparkSession and dataset fixtures."""

import os
from pathlib import Path

import pytest

from cohortstats.session import (
    BROADCAST_BYTES_KEY,
    ROWS_PER_TASK_KEY,
    build_session,
    settings,
)
from tests import odd_tables


def pytest_addoption(parser):
    parser.addoption(
        "--exhaustive", action="store_true", help="also run every job on every data set"
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--exhaustive"):
        config.hook.pytest_deselected(
            items=[item for item in items if item.get_closest_marker("exhaustive")]
        )
        items[:] = [item for item in items if not item.get_closest_marker("exhaustive")]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # The tests run many tiny jobs, for which the optimising JIT compiler is not worth its overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample dataset of 5,000 patients and their feeds."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, sample_dir) -> str:
    """A few hundred rows with dirty values, ties and duplicates. One hot key accounts for a third of each table."""
    return odd_tables.write(
        odd_tables.make_dirty_tables(), sample_dir, tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def flat_dir(tmp_path_factory, sample_dir) -> str:
    """Degenerate dataset with zero variance, no diseased patients and some entirely missing fields."""
    return odd_tables.write(
        odd_tables.make_degenerate_tables(), sample_dir, tmp_path_factory.mktemp("flat")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, sample_dir) -> str:
    """Dataset in which every table is empty."""
    return odd_tables.write(
        {name: [] for name in odd_tables.make_dirty_tables()},
        sample_dir,
        tmp_path_factory.mktemp("empty"),
    )


@pytest.fixture
def as_if_large(spark):
    """Force every operator to use its plan for hot keys and for tables too large to broadcast."""
    overrides = {
        ROWS_PER_TASK_KEY: "3",
        BROADCAST_BYTES_KEY: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield
