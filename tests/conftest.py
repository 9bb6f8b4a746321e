"""Shared pytest fixtures for the Spark session and sample data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tablewright.session import SINGLE_MACHINE_SETTINGS, start_session
from tests.support import settings, write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    test_settings = {
        **SINGLE_MACHINE_SETTINGS,
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = start_session("tablewright tests", "local[*]", test_settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def rough_data(small_data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the small dataset, injecting nulls, NaN, infinities, duplicate rows and hot keys."""
    data_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(Path(small_data), data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def rough_medium_data(
    medium_data: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Like ``rough_data`` with 10x the rows: enough loan defaults to show a model beats chance."""
    data_dir = tmp_path_factory.mktemp("rough_medium")
    write_dirty_copy(Path(medium_data), data_dir)
    return str(data_dir)


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and auto-broadcast so small tables behave like large ones."""
    large_table_settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    with settings(spark, large_table_settings):
        yield
