"""Shared fixtures for the Spark session and the input table directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from claimloom.session import build_session, overridden
from tests.awkward_tables import generate_edge_case_rows
from tests.support import LARGE_TABLE_SETTINGS, lower_size_thresholds, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, data_root) -> str:
    """Return a directory of the smallest sample tables with edge-case rows appended."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        generate_edge_case_rows(),
        data_root / "sf0.001",
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory in which every input table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def large_plans(spark, monkeypatch) -> Iterator[None]:
    """Force small tables to use the code paths and query plans meant for large tables."""
    lower_size_thresholds(monkeypatch)
    with overridden(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture
def location(tmp_path) -> str:
    """Return a temporary output path for a job."""
    return str(tmp_path / "output")
