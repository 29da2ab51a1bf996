"""Streaming jobs that each maintain one gold table from landed trip files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.times import hour_start, month_start
from tripstrata.operators.joins import enrich
from tripstrata.operators.merge import anti_join
from tripstrata.operators.outliers import Fences
from tripstrata.operators.validation import row_hashes
from tripstrata.plans.merging import merge_into_partitions
from tripstrata.plans.together import run_concurrently
from tripstrata.plans.trip_tables import (
    BY_FILE_MONTH,
    BY_MONTH_AND_PICKUP_DATE,
    TripTables,
)
from tripstrata.session import scale_shuffle_partitions
from tripstrata.sources.lakehouse import Lakehouse
from tripstrata.sources.layout import Layout
from tripstrata.sources.scratch import staged
from tripstrata.sources.snapshots import Load
from tripstrata.streaming.runner import StreamJob, read_landing_stream
from tripstrata.streaming.trip_layers import append_clean, find_previously_saved_trips
from tripstrata.streaming.watermarks import (
    ROCKSDB_STATE_SETTINGS,
    aggregate_closed_hourly_windows,
)
from tripstrata.trips.cleaning import PICKUP, valid_trips, with_trip_times
from tripstrata.trips.fares import filter_fare_outliers
from tripstrata.trips.marts import (
    BY_DISTANCE,
    MART_INPUT_COLUMNS,
    add_totals,
    compute_mart_totals,
    format_mart,
)
from tripstrata.trips.zones import read_zone_lookup

_BY_WINDOW_MONTH = Layout(("window_month",))
_DIGEST_COLUMNS = ("digest_high", "digest_low")


def _counting_job(
    lake: Lakehouse,
    name: str,
    update_totals: Callable[[DataFrame, Load], object],
    read_result: Callable[[], DataFrame],
) -> StreamJob:
    """Build a job that passes each clean trip to `update_totals` once, even if it is late or redelivered.

    Deduplication stores only each trip's id and a 128-bit row digest, partitioned by month and pickup date.
    """
    digest_table = lake.batch_table(
        "silver", f"{name}_digests", BY_MONTH_AND_PICKUP_DATE
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        row_count = batch_df.count()
        # Configure both sessions: a micro-batch has its own, but joins with existing rows run in the table's.
        for session in (batch_df.sparkSession, lake.spark):
            scale_shuffle_partitions(session, row_count)
        digest_exprs = [
            f"{expr} AS {alias}"
            for expr, alias in zip(row_hashes(batch_df.columns), _DIGEST_COLUMNS)
        ]
        valid_df = with_trip_times(valid_trips(batch_df))
        projected_df = valid_df.selectExpr(
            "trip_id", *digest_exprs, *digest_table.layout.columns, *MART_INPUT_COLUMNS
        )
        with staged(projected_df.distinct()) as trips:
            existing_df = find_previously_saved_trips(digest_table, trips, batch_id)
            new_df = (
                trips
                if existing_df is None
                else anti_join(trips, existing_df.select("trip_id", *_DIGEST_COLUMNS))
            )
            run_concurrently(
                lake.spark,
                lambda: digest_table.append_batch(
                    new_df.drop(*MART_INPUT_COLUMNS), batch_id
                ),
                lambda: update_totals(new_df, Load(name, batch_id)),
            )

    return StreamJob(
        read_landing_stream(lake, "trips"),
        process_batch,
        lake.progress(name),
        read_result,
    )


def _with_window(clean_df: DataFrame) -> DataFrame:
    return clean_df.withColumns(
        {"window_month": month_start(PICKUP), "window_start": hour_start(PICKUP)}
    )


def trips_by_window_job(lake: Lakehouse) -> StreamJob:
    """Maintain hourly trip counts and average fares in `trips_by_window`. Late trips update their window."""
    table = lake.snapshot_table("gold", "trips_by_window", _BY_WINDOW_MONTH)

    def with_avg_fare(totals: DataFrame) -> DataFrame:
        return totals.withColumn("avg_fare", F.expr("fare_sum / total_trips"))

    def update_totals(clean_df: DataFrame, load: Load) -> None:
        totals = (
            _with_window(clean_df)
            .groupBy(
                "window_month",
                "window_start",
                F.expr("window_start + INTERVAL 1 HOUR AS window_end"),
            )
            .agg(
                F.count("*").alias("total_trips"),
                F.sum("fare_amount").alias("fare_sum"),
            )
        )
        merge_into_partitions(
            table,
            with_avg_fare(totals),
            lambda df: with_avg_fare(add_totals(df.drop("avg_fare"))),
            load,
        )

    return _counting_job(
        lake,
        "trips_by_window",
        update_totals,
        lambda: table.read().drop("window_month", "fare_sum"),
    )


def demand_by_window_job(lake: Lakehouse, zones: DataFrame | None = None) -> StreamJob:
    """Maintain hourly trip counts per pickup zone in `demand_by_window`. Late trips update their window.

    Zone and borough names come from the landed zone lookup unless `zones` is given.
    """
    if zones is None:
        zones = read_zone_lookup(lake.spark, TripTables(lake).zones_landing)
    table = lake.snapshot_table("gold", "demand_by_window", _BY_WINDOW_MONTH)
    group_cols = ["window_month", "window_start", "pulocationid"]

    def with_zone_names(totals: DataFrame) -> DataFrame:
        enriched_df = enrich(
            totals,
            zones,
            "pulocationid",
            "locationid",
            {"zone": "zone", "borough": "borough"},
        )
        return enriched_df.select(*group_cols, "zone", "borough", "total_trips")

    def update_totals(clean_df: DataFrame, load: Load) -> None:
        totals = (
            _with_window(clean_df)
            .groupBy(*group_cols)
            .agg(F.count("*").alias("total_trips"))
        )
        merge_into_partitions(
            table,
            with_zone_names(totals),
            lambda df: with_zone_names(add_totals(df.drop("zone", "borough"))),
            load,
        )

    return _counting_job(
        lake,
        "demand_by_window",
        update_totals,
        lambda: table.read().drop("window_month"),
    )


def fare_by_distance_job(lake: Lakehouse) -> StreamJob:
    """Incrementally update the `fare_by_distance` mart."""
    totals_table = lake.snapshot_table("gold", "fare_by_distance_totals")
    mart = TripTables(lake, streamed=True).marts[BY_DISTANCE]

    def update_totals(clean_df: DataFrame, load: Load) -> None:
        merge_into_partitions(
            totals_table, compute_mart_totals(clean_df, [BY_DISTANCE]), add_totals, load
        )
        mart.overwrite(format_mart(totals_table.read(), BY_DISTANCE))

    return _counting_job(lake, BY_DISTANCE, update_totals, mart.read)


def closed_windows_job(
    lake: Lakehouse, watermark_delay: str = "30 minutes"
) -> StreamJob:
    """Append each hour's trip count and average fare to `closed_windows` once, `watermark_delay` after it ends.

    Trips that arrive after their window has closed are dropped, so published rows never change.
    """
    table = lake.sink_table("gold", "closed_windows")
    measures = [
        F.count("*").alias("total_trips"),
        F.avg("fare_amount").alias("avg_fare"),
    ]
    hourly_df = aggregate_closed_hourly_windows(
        valid_trips(read_landing_stream(lake, "trips")),
        PICKUP,
        watermark_delay,
        measures,
    )
    return StreamJob(
        hourly_df,
        table,
        lake.progress("closed_windows"),
        table.read,
        settings=ROCKSDB_STATE_SETTINGS,
    )


def outlier_alerts_job(lake: Lakehouse, bounds: Fences) -> StreamJob:
    """Append clean trips with fares outside fixed bounds to `outlier_alerts`. The filter is applied at the scan."""
    table = lake.batch_table("gold", "outlier_alerts", BY_FILE_MONTH)
    outliers_df = filter_fare_outliers(
        read_landing_stream(lake, "trips"), bounds
    ).select("*", *bounds.columns("lower_bound", "upper_bound"))
    return StreamJob(
        outliers_df,
        lambda batch_df, batch_id: append_clean(table, batch_df, batch_id),
        lake.progress("outlier_alerts"),
        table.read,
    )
