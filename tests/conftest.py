"""Shared fixtures: a Spark session and the source tables with edge-case rows added."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime import create_small_dataframe
from riskloom.session import build_session
from tests.odd_rows import copy_with_edge_cases
from tests.support import connect_duckdb


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    tables_dir = tmp_path_factory.mktemp("tables")
    copy_with_edge_cases(data_root / "sf0.01", tables_dir)
    return str(tables_dir)


@pytest.fixture
def duck(data_dir: str) -> Iterator[duckdb.DuckDBPyConnection]:
    with connect_duckdb(data_dir) as connection:
        yield connection


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    return lambda schema, rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Split small inputs across multiple shuffle partitions and Arrow batches to mimic scale."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
