from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest

from tests.awkward_data import build_edge_case_tables
from tests.support import write_tables
from trackdelta.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.ui.explainMode": "simple",
        "spark.buffer.pageSize": "2m",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Allow two attempts per task so that tests can inject a task failure.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_sample_dir() -> str:
    """Realistic tables that are small enough for brute-force checks."""
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Realistic tables for 80 accounts."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Realistic tables for 800 accounts, large enough to evaluate estimates and models."""
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), build_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def other_awkward_dir(tmp_path_factory) -> str:
    """Edge-case tables whose snapshots span a year boundary."""
    tables = build_edge_case_tables(
        seed=3, start=datetime(2024, 12, 28, tzinfo=timezone.utc)
    )
    return write_tables(tmp_path_factory.mktemp("awkward"), tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
