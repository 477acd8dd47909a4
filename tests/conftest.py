"""Shared fixtures for the Spark session and input directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from shelfcast.session import build_session
from tests import made_up

pytest.register_assert_rewrite("tests.support")

# On tables this small, the optimising JIT compiler costs more time than it saves.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "shelfcast-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.files.minPartitionNum": "2",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="module")
def background():
    """Thread pool for starting jobs before their tests, as one small job leaves most cores idle."""
    pool = ThreadPoolExecutor(4)
    yield pool
    pool.shutdown(cancel_futures=True)


def sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def no_history_dir(tmp_path_factory):
    tables = made_up.make_edge_case_tables() | {
        "demand_history": [],
        "history_revisions": [],
    }
    return made_up.write_tables(tmp_path_factory.mktemp("no_history"), tables)


@pytest.fixture(scope="session")
def worked_example_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("worked"), made_up.make_example_tables()
    )
