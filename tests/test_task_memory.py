"""Tests that task memory stays bounded, even in a Spark session not created by the library."""

import pytest

from tests.costs import generate_trips, measured
from tripstrata.plans import bronze
from tripstrata.plans.quality_report import build_quality_report
from tripstrata.plans.trip_tables import TripTables
from tripstrata.sources.datasets import (
    dataset_path,
    read_with_file_schema,
    read_dataset,
)
from tripstrata.sources.lakehouse import Lakehouse


@pytest.fixture
def plain_session(spark):
    session = spark.newSession()
    # Simulate an input large enough that Spark does not shrink splits to keep every core busy.
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session


@pytest.fixture(scope="module")
def twenty_files(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("files"))
    generate_trips(spark, 200).repartition(20).write.parquet(
        dataset_path(data_dir, "trips")
    )
    return data_dir


def test_landing_and_bronze_load_do_not_sort(plain_session):
    tables = TripTables(Lakehouse.scratch(plain_session))
    trips = generate_trips(plain_session)
    with measured(plain_session) as metrics:
        bronze.land_trips(tables, trips)
        bronze.build_bronze(tables)
    assert metrics["memory"] < 1 << 20


def test_read_dataset_uses_small_splits_unless_overridden(plain_session, twenty_files):
    assert read_dataset(plain_session, twenty_files, "trips").rdd.getNumPartitions() > 1
    plain_session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    assert (
        read_dataset(plain_session, twenty_files, "trips").rdd.getNumPartitions() == 1
    )


def test_quality_report_uses_small_splits(plain_session, twenty_files):
    raw_df = read_with_file_schema(plain_session, twenty_files, "trips")
    build_quality_report(raw_df)
    assert raw_df.rdd.getNumPartitions() > 1
