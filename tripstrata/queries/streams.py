"""Streaming trip jobs that replay stored trips one batch at a time, restarting between batches."""

from __future__ import annotations

from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.operators.outliers import EXACT
from tripstrata.plans.bronze import land_zones
from tripstrata.plans.trip_tables import TripTables
from tripstrata.sources.datasets import read_dataset
from tripstrata.sources.lakehouse import Lakehouse
from tripstrata.streaming import trip_changes, trip_layers, trip_metrics
from tripstrata.streaming.backfill import Deliveries, backfill
from tripstrata.streaming.runner import StreamJob
from tripstrata.trips.cleaning import PICKUP, clean_trips
from tripstrata.trips.fares import FARE, compute_fare_fences


def _split_by_file_month(lake: Lakehouse, trips: DataFrame) -> Deliveries:
    return Deliveries(lake, "trips", trips, F.col("file_month"))


def _backfill_all_months(job: StreamJob, lake: Lakehouse, data_dir: str) -> DataFrame:
    backfill(
        job, _split_by_file_month(lake, read_dataset(lake.spark, data_dir, "trips"))
    )
    return job.result()


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each batch to the raw table with lineage columns, rerun with no new input, and return the table."""
    lake = Lakehouse.scratch(spark)
    job = trip_layers.bronze_job(lake)
    backfill(job, _split_by_file_month(lake, read_dataset(spark, data_dir, "trips")))
    job.drain()
    return job.result()


def stream_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trips into the clean and quarantine tables and return their union, distinguished by `rejection_reason`."""
    lake = Lakehouse.scratch(spark)
    return _backfill_all_months(trip_layers.silver_job(lake), lake, data_dir).drop(
        "pickup_ts", "dropoff_ts"
    )


def stream_medallion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trips through bronze, silver and gold, and return the union of the three marts."""
    lake = Lakehouse.scratch(spark)
    land_zones(TripTables(lake, streamed=True), read_dataset(spark, data_dir, "zones"))
    return _backfill_all_months(trip_layers.medallion_job(lake), lake, data_dir)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid trips across files, using a 35-day watermark to bound state."""
    lake = Lakehouse.scratch(spark)
    return _backfill_all_months(trip_changes.dedup_job(lake), lake, data_dir)


def stream_trips_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and average fare per hourly window, updated as late data arrives."""
    lake = Lakehouse.scratch(spark)
    return _backfill_all_months(trip_metrics.trips_by_window_job(lake), lake, data_dir)


def stream_demand_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count per hourly window and pickup zone, with zone names, updated as late data arrives."""
    lake = Lakehouse.scratch(spark)
    job = trip_metrics.demand_by_window_job(
        lake, read_dataset(spark, data_dir, "zones")
    )
    return _backfill_all_months(job, lake, data_dir)


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and average fare for hourly windows finalized by a 30-minute watermark."""
    lake = Lakehouse.scratch(spark)
    return _backfill_all_months(trip_metrics.closed_windows_job(lake), lake, data_dir)


def stream_restart_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise crash recovery: fail the fare-by-distance job on its second batch, restart it, and return the mart.

    The failure is injected at the worst-case point: after the sink write and before the checkpoint commit.
    """
    lake = Lakehouse.scratch(spark)
    job = trip_metrics.fare_by_distance_job(lake)
    batches = _split_by_file_month(lake, read_dataset(spark, data_dir, "trips"))
    crash_message = "planned crash of a recovery drill"

    def write_and_crash(batch_df: DataFrame, batch_id: int) -> None:
        job.sink(batch_df, batch_id)
        raise RuntimeError(crash_message)

    for batch_name in batches:
        if batch_name == batches.names[:2][-1]:
            try:
                replace(job, sink=write_and_crash).drain()
            except StreamingQueryException as exc:
                if crash_message not in str(exc):
                    raise
        job.drain()
    return job.result()


def stream_upsert_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the trips table, upsert each batch of out-of-order updates as it arrives, and return the final table."""
    lake = Lakehouse.scratch(spark)
    trip_changes.seed_upsert_target(lake, read_dataset(spark, data_dir, "trips"))
    job = trip_changes.upsert_job(lake)
    backfill(
        job,
        Deliveries(
            lake,
            "trip_updates",
            read_dataset(spark, data_dir, "trip_updates"),
            F.col("batch_no"),
        ),
    )
    return job.result()


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact IQR fences from the earliest month, stream the later months, and return the fare outliers."""
    lake = Lakehouse.scratch(spark)
    trips_df = read_dataset(spark, data_dir, "trips")
    is_baseline = F.col("file_month") == trips_df.agg(F.min("file_month")).first()[0]
    job = trip_metrics.outlier_alerts_job(
        lake, compute_fare_fences(clean_trips(trips_df.filter(is_baseline)), EXACT)
    )
    backfill(job, _split_by_file_month(lake, trips_df.filter(~is_baseline)))
    return job.result().select(
        "trip_id",
        "file_month",
        PICKUP,
        "trip_distance",
        FARE,
        "lower_bound",
        "upper_bound",
    )
