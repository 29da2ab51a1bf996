"""Shared pytest fixtures: a small local Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import samples
from tripstrata.plans.trip_tables import TripTables
from tripstrata.session import build_session
from tripstrata.sources.lakehouse import Lakehouse


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--thorough",
        action="store_true",
        help="compare every query with its SQL on every data folder",
    )
    parser.addoption(
        "--data",
        default="sf0.01",
        help="the folder of generated data, within TEST_DATA_DIR",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "2",
        # Use a non-UTC zone with a DST transition in the data's range to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        # Tests are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "4000",
    }
    master_with_retry = "local[4,2]"
    session = build_session("tests", master_with_retry, spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark: SparkSession) -> Lakehouse:
    return Lakehouse.scratch(spark)


@pytest.fixture
def tables(lake: Lakehouse) -> TripTables:
    return TripTables(lake)


@pytest.fixture(scope="session")
def generated_data(pytestconfig: pytest.Config) -> str:
    return str(
        Path(os.environ["TEST_DATA_DIR"])
        / pytestconfig.getoption("--data", default="sf0.01")
    )


@pytest.fixture(scope="session")
def awkward_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_data_folder(
        tmp_path_factory.mktemp("awkward"), **samples.edge_case_inputs()
    )


@pytest.fixture(scope="session")
def empty_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_data_folder(tmp_path_factory.mktemp("empty"))
