"""Test that a large file written by one task is split across multiple tasks on read."""

import pytest
from pyspark.sql import functions as F

from tripstrata.sources import landing

ROW_COUNT = 50_000


@pytest.fixture
def forty_megabytes(spark):
    """Return a single-partition DataFrame of incompressible synthetic rows."""
    noise = F.concat(
        *[F.unhex(F.sha2(F.expr(f"id || '/{salt}'"), 512)) for salt in range(13)]
    )
    return spark.range(ROW_COUNT, numPartitions=1).select(noise.alias("noise"))


def assert_distributed_across_tasks(df):
    partition_counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == ROW_COUNT
    assert max(partition_counts) < ROW_COUNT / 2


def test_land_deliveries_writes_splittable_files(tables, forty_megabytes):
    landing.land_deliveries(forty_megabytes, tables.trips_landing, F.lit(1))
    assert_distributed_across_tasks(
        landing.read_landed(tables.spark, tables.trips_landing)
    )


def test_land_delivery_writes_splittable_files(tables, forty_megabytes):
    landing.land_delivery(forty_megabytes, tables.trips_landing, 1)
    assert_distributed_across_tasks(
        landing.read_landed(tables.spark, tables.trips_landing)
    )


def test_direct_table_overwrite_writes_splittable_files(tables, forty_megabytes):
    tables.raw.overwrite(forty_megabytes)
    assert_distributed_across_tasks(tables.raw.read())
