"""Test that AQE does not coalesce a wide key shuffle into one task per core. Partition sizes are scaled down."""

import pytest

from tests.costs import generate_trips, measured
from tests.lakes import land_trips_and_zones
from tests.samples import JANUARY
from tripstrata import session
from tripstrata.plans import bronze, repairs, silver
from tripstrata.sources.lakehouse import Lakehouse
from tripstrata.sources.landing import land_delivery
from tripstrata.streaming.trip_layers import silver_job

TRIP_COUNT = 16_000
PARTITION_ROWS = 1000
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def lake(spark, monkeypatch):
    """Return a scratch lakehouse whose session coalesces partitions up to Spark's default advisory size."""
    monkeypatch.setattr(session, "_ROWS_PER_PARTITION", PARTITION_ROWS)
    isolated_spark = spark.newSession()
    isolated_spark.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    )
    return Lakehouse.scratch(isolated_spark)


def test_reload_month_limits_rows_per_task(tables):
    land_trips_and_zones(tables, generate_trips(tables.spark, 10))
    bronze.build_bronze(tables)
    silver.write_silver(tables, tables.raw.read())
    land_delivery(
        generate_trips(tables.spark, TRIP_COUNT).union(
            generate_trips(tables.spark, 30)
        ),
        tables.trips_landing,
        JANUARY,
    )
    with measured(tables.spark) as metrics:
        repairs.reload_month(tables, JANUARY)
    assert metrics["held_rows"] < 2 * PARTITION_ROWS
    assert dict(tables.clean.read().groupBy("_copies").count().collect()) == {
        1: TRIP_COUNT - 30,
        2: 30,
    }


def test_switch_source_limits_rows_per_task(tables, tmp_path):
    generate_trips(tables.spark, TRIP_COUNT).write.parquet(str(tmp_path / "trips"))
    with measured(tables.spark) as metrics:
        repairs.switch_source(
            tables, tables.spark.read.parquet(str(tmp_path / "trips")), "trips"
        )
    assert metrics["held_rows"] < 2 * PARTITION_ROWS
    assert tables.clean.read().count() == TRIP_COUNT


def test_silver_stream_limits_rows_per_task_when_month_spans_two_deliveries(lake):
    job = silver_job(lake)
    land_delivery(generate_trips(lake.spark, 100), lake.landing("trips"), 1)
    job.drain()
    land_delivery(generate_trips(lake.spark, TRIP_COUNT), lake.landing("trips"), 2)
    with measured(lake.spark) as metrics:
        job.drain()
    assert metrics["held_rows"] < 2 * PARTITION_ROWS
    assert job.result().count() == job.result().distinct().count() == TRIP_COUNT


def test_advisory_partition_size_is_restored_and_respects_user_setting(spark):
    isolated_spark = spark.newSession()
    with session.grouping_keys(isolated_spark):
        assert isolated_spark.conf.get(ADVISORY_PARTITION_SIZE_KEY, None)
    assert isolated_spark.conf.get(ADVISORY_PARTITION_SIZE_KEY, None) is None
    isolated_spark.conf.set(ADVISORY_PARTITION_SIZE_KEY, "1m")
    with session.grouping_keys(isolated_spark):
        assert isolated_spark.conf.get(ADVISORY_PARTITION_SIZE_KEY) == "1m"
    assert isolated_spark.conf.get(ADVISORY_PARTITION_SIZE_KEY) == "1m"
