"""Test streaming jobs one input file at a time, recreating the job for each run to simulate a restart."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_same_rows, to_sorted_rows
from tests.samples import (
    FEBRUARY,
    JANUARY,
    MARCH,
    ZONES,
    make_alert,
    make_arrival,
    create_df,
    make_position,
    stop,
    make_trip,
    make_update,
)
from tripstrata.plans.bronze import DEFAULT_SOURCE, land_zones
from tripstrata.plans.corrections import get_current_trips_table
from tripstrata.plans.repairs import correct_trips, reload_month
from tripstrata.plans.trip_tables import TripTables
from tripstrata.queries.streams import stream_bronze_ingest
from tripstrata.queries.upkeep import switch_batch_to_stream
from tripstrata.session import stream_settings
from tripstrata.sources.datasets import read_dataset
from tripstrata.sources.landing import LINEAGE_COLUMNS
from tripstrata.streaming import trip_changes, trip_layers, trip_metrics
from tripstrata.streaming.transit_feeds import (
    AlertFeed,
    ArrivalFeed,
    PositionFeed,
    without_partitioning,
)
from tripstrata.trips.cleaning import clean_trips
from tripstrata.trips.marts import BY_HOUR, build_fare_by_distance


def append_to_landing(lake, source, rows):
    create_df(lake.spark, source, rows).coalesce(1).write.mode("append").parquet(
        lake.landing(source)
    )


def crash_after_writing(job):
    def write_then_fail(batch_df, batch_id):
        job.sink(batch_df, batch_id)
        raise RuntimeError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        replace(job, sink=write_then_fail).drain()


def count_state_rows(job):
    query = job.start()
    query.awaitTermination()
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_bronze_stream_ingests_each_row_once_with_increasing_load_times(
    spark, awkward_data
):
    raw_df = stream_bronze_ingest(spark, awkward_data)
    assert_same_rows(
        raw_df.drop(*LINEAGE_COLUMNS), read_dataset(spark, awkward_data, "trips")
    )
    months, source_files, load_times, source_labels = zip(
        *to_sorted_rows(raw_df.select("file_month", *LINEAGE_COLUMNS).distinct())
    )
    assert all(
        f"/delivery={month}/" in source_file
        for month, source_file in zip(months, source_files)
    )
    (_, first), (_, second), (_, third) = sorted(set(zip(months, load_times)))
    assert first < second < third
    assert set(source_labels) == {DEFAULT_SOURCE}


def test_job_stays_active_with_processing_time_trigger(lake):
    job = trip_layers.bronze_job(lake)
    query = job.start(every="200 milliseconds")
    try:
        for trip_id in (1, 2):
            append_to_landing(lake, "trips", [make_trip(trip_id)])
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    job.drain()
    assert to_sorted_rows(job.result().select("trip_id")) == [(1,), (2,)]


def test_stream_settings_do_not_leak_into_session(spark, lake):
    append_to_landing(lake, "trips", [make_trip(1)])
    original_conf = spark.conf.getAll
    query = trip_changes.dedup_job(lake).start()
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.getAll == original_conf


def test_stream_settings_do_not_change_writer_config_for_other_threads(spark):
    isolated_spark = spark.newSession()
    with stream_settings(isolated_spark, {}):
        assert (
            isolated_spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None)
            is None
        )


def test_medallion_job_is_exactly_once_across_partial_deliveries_and_crash(spark, lake):
    tables = TripTables(lake, streamed=True)
    land_zones(tables, create_df(spark, "zones", ZONES))
    append_to_landing(lake, "trips", [make_trip(1), make_trip(2, fare_amount=0.0)])
    trip_layers.medallion_job(lake).drain()
    append_to_landing(
        lake,
        "trips",
        [make_trip(1), make_trip(2, fare_amount=0.0), make_trip(3, fare_amount=13.0)],
    )
    crash_after_writing(trip_layers.medallion_job(lake))
    trip_layers.medallion_job(lake).drain()
    assert [
        table.read().count() for table in (tables.raw, tables.clean, tables.rejected)
    ] == [5, 2, 2]
    assert to_sorted_rows(tables.marts[BY_HOUR].read()) == [(8, 2, 12.5)]


def test_incremental_deliveries_match_batch_result_without_storing_full_rows(
    spark, lake, awkward_data
):
    january_df = read_dataset(spark, awkward_data, "trips").filter(
        f"file_month = '{JANUARY}'"
    )
    rows = [row.asDict() for row in january_df.collect()]
    for offset in range(10):
        append_to_landing(lake, "trips", rows[offset::10] + rows[offset::7])
        job = trip_metrics.fare_by_distance_job(lake)
        job.drain()
    assert_same_rows(job.result(), build_fare_by_distance(clean_trips(january_df)))
    (dedup_state_df,) = (
        spark.table(name) for name in lake.register_tables() if "_silver." in name
    )
    assert dedup_state_df.columns == [
        "trip_id",
        "digest_high",
        "digest_low",
        "batch_id",
        "file_month",
        "pickup_date",
    ]


def test_switch_batch_to_stream_handles_empty_input(spark, empty_data):
    counts_df = switch_batch_to_stream(spark, empty_data).select(
        "table_name", "total_trips"
    )
    assert to_sorted_rows(counts_df) == [
        ("trips_clean", 0),
        ("trips_raw", 0),
        ("trips_rejected", 0),
    ]


def test_late_trip_updates_window_and_duplicate_is_ignored(lake):
    for rows in (
        [make_trip(1), make_trip(2, "2024-03-20 10:59:59.999")],
        [make_trip(1), make_trip(3, fare_amount=15.0)],
    ):
        append_to_landing(lake, "trips", rows)
        job = trip_metrics.trips_by_window_job(lake)
        job.drain()
    assert to_sorted_rows(job.result()) == [
        (datetime(2024, 1, 15, 8), datetime(2024, 1, 15, 9), 2, 13.5),
        (datetime(2024, 3, 20, 10), datetime(2024, 3, 20, 11), 1, 12.0),
    ]


def test_closed_window_is_emitted_and_evicted_from_state(lake):
    runs = [
        ({1: "08:10", 2: "08:50", 3: "09:10"}, {}),
        ({2: "08:50", 4: "08:05", 5: "09:30"}, {8: 3}),
        ({6: "08:59", 7: "12:00"}, {8: 3, 9: 2}),
    ]
    for pickups, expected_counts in runs:
        append_to_landing(
            lake,
            "trips",
            [
                make_trip(trip_id, f"2024-01-15 {time}")
                for trip_id, time in pickups.items()
            ],
        )
        job = trip_metrics.closed_windows_job(lake)
        state_row_count = count_state_rows(job)
        assert [
            (start.hour, count) for start, count, _ in to_sorted_rows(job.result())
        ] == list(expected_counts.items())
    trips_in_open_windows = 1
    assert state_row_count == trips_in_open_windows


def test_dedup_drops_duplicates_within_watermark_and_evicts_expired_state(lake):
    latest_pickup = "2024-02-19 08:00"
    deliveries = [
        [
            make_trip(1, "2024-01-31 08:00"),
            make_trip(1, "2024-01-31 08:00"),
            make_trip(2, "2009-01-01 00:00"),
            make_trip(3, latest_pickup),
        ],
        [
            make_trip(1, "2024-01-31 08:00", file_month=FEBRUARY),
            make_trip(4, "2024-01-15 08:00:00", file_month=FEBRUARY),
            make_trip(5, "2024-01-15 08:00:00.000001", file_month=FEBRUARY),
        ],
        [make_trip(6, "2024-03-31 08:00", file_month=MARCH)],
    ]
    for rows in deliveries:
        append_to_landing(lake, "trips", rows)
        job = trip_changes.dedup_job(lake)
        state_row_count = count_state_rows(job)
    deduplicated_rows = to_sorted_rows(job.result().select("trip_id", "file_month"))
    assert deduplicated_rows == [
        (1, JANUARY),
        (2, JANUARY),
        (3, JANUARY),
        (5, FEBRUARY),
        (6, MARCH),
    ]
    assert state_row_count == 1


def test_upsert_ignores_stale_out_of_order_update(spark, lake):
    trip_changes.seed_upsert_target(
        lake,
        create_df(
            spark, "trips", [make_trip(1), make_trip(1), make_trip(2), make_trip(2)]
        ),
    )
    append_to_landing(
        lake,
        "trip_updates",
        [
            make_update(
                1, make_trip(1, fare_amount=20.0, file_month=FEBRUARY), at="12:00"
            )
        ],
    )
    trip_changes.upsert_job(lake).drain()
    append_to_landing(
        lake,
        "trip_updates",
        [
            make_update(2, make_trip(1, fare_amount=30.0), at="11:00"),
            make_update(3, make_trip(3)),
        ],
    )
    crash_after_writing(trip_changes.upsert_job(lake))
    version = get_current_trips_table(lake).version()
    job = trip_changes.upsert_job(lake)
    job.drain()
    assert get_current_trips_table(lake).version() == version
    assert to_sorted_rows(job.result().select("trip_id", "fare_amount")) == [
        (1, 20.0),
        (2, 12.0),
        (2, 12.0),
        (3, 12.0),
    ]


def test_upsert_job_rejects_target_without_ordering_columns(spark, lake):
    get_current_trips_table(lake).overwrite(create_df(spark, "trips", [make_trip(1)]))
    with pytest.raises(ValueError, match="seed_upsert_target"):
        trip_changes.upsert_job(lake)


def test_lower_message_id_replaces_saved_position_even_after_crash(lake):
    feed = PositionFeed(lake)
    first_batch = [
        make_position(5, "bus", "08:10", route_id="7"),
        make_position(6, None, "08:10"),
    ]
    append_to_landing(lake, feed.source, first_batch)
    feed.full_job().drain()
    append_to_landing(
        lake,
        feed.source,
        [
            *first_batch,
            make_position(4, "bus", "08:10", lag=60, route_id="8"),
            make_position(7, "bus", "07:59"),
        ],
    )
    crash_after_writing(feed.full_job())
    feed.full_job().drain()
    assert feed.raw.read().count() == 6
    assert to_sorted_rows(feed.clean.read().select("message_id")) == [(4,), (7,)]
    assert to_sorted_rows(feed.quarantine.read().select("message_id", "status")) == [
        (5, "duplicate"),
        (6, "no_vehicle"),
    ]
    assert to_sorted_rows(feed.latest.read().select("message_id")) == [(4,)]
    assert to_sorted_rows(without_partitioning(feed.route_activity)) == [
        (datetime(2024, 4, 1, 7), "7", 1, 1, 8.0),
        (datetime(2024, 4, 1, 8), "8", 1, 1, 8.0),
    ]


def test_newer_prediction_supersedes_older_prediction(lake):
    feed = ArrivalFeed(lake)
    deliveries = [
        [
            make_arrival(
                1,
                "a",
                "08:00",
                [stop(1, "08:30", 900), stop(2, "09:10", 800), stop(3, "09:20", 10)],
            )
        ],
        [make_arrival(2, "a", "08:10", [stop(1, "09:05", 30), stop(2, None, None)])],
    ]
    for rows in deliveries:
        append_to_landing(lake, feed.source, rows)
        feed.full_job().drain()
    assert to_sorted_rows(without_partitioning(feed.route_delays)) == [
        (datetime(2024, 4, 1, 9), "7", 2, 20.0, 30)
    ]


def test_newer_alert_removes_routes_no_longer_listed(lake):
    feed = AlertFeed(lake)
    for message in [
        make_alert(1, "works", "08:00", ["7", "8"]),
        make_alert(2, "works", "2024-04-02 08:00", ["8"]),
    ]:
        append_to_landing(lake, feed.source, [message])
        feed.full_job().drain()
    assert to_sorted_rows(
        feed.by_route.read().select("alert_id", "route_id", "header_text")
    ) == [("works", "8", "version 2")]
