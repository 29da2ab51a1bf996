"""Test the per-delivery shuffle cost of the stream that takes over the batch job's tables."""

from tests.costs import TRIP_COUNT, generate_trips, measured
from tests.lakes import land_trips_and_zones
from tripstrata.operators import merge
from tripstrata.plans import bronze, silver
from tripstrata.session import borrowed_settings
from tripstrata.sources.landing import add_lineage, land_delivery, read_landed
from tripstrata.streaming.handover import handover_job


def test_delivery_too_large_to_broadcast_does_not_shuffle_existing_rows(
    spark, tables, monkeypatch
):
    land_trips_and_zones(tables, generate_trips(spark))
    bronze.build_bronze(tables)
    silver.write_silver(tables, tables.raw.read())
    land_delivery(
        generate_trips(spark, TRIP_COUNT + 1000).filter("trip_id % 500 = 0"),
        tables.trips_landing,
        1,
    )
    monkeypatch.setattr(merge, "broadcast_bytes", lambda keys: "count(*) * 1000000000")
    with borrowed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), measured(spark) as metrics:
        handover_job(tables).drain()
    assert metrics["shuffled_rows"] < TRIP_COUNT / 10
    assert (tables.clean.read().count(), tables.set_aside.read().count()) == (
        TRIP_COUNT + 2,
        TRIP_COUNT // 500,
    )
