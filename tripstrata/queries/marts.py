"""Demand and fare aggregations by time, location and distance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.plans.silver import read_date_range
from tripstrata.plans.trip_tables import TripTables
from tripstrata.sources.datasets import read_dataset
from tripstrata.sources.lakehouse import Lakehouse
from tripstrata.sources.scratch import stage
from tripstrata.trips import marts, zones
from tripstrata.trips.cleaning import PICKUP, clean_trips


def _read_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trips(read_dataset(spark, data_dir, "trips"))


def _save_and_read_mart(mart: str, rows: DataFrame) -> DataFrame:
    table = TripTables(Lakehouse.scratch(rows.sparkSession)).marts[mart]
    table.overwrite(rows)
    return table.read()


def gold_trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the trip count and average fare per hour of day."""
    return _save_and_read_mart(
        marts.BY_HOUR, marts.build_trips_by_hour(_read_clean_trips(spark, data_dir))
    ).orderBy("pickup_hour")


def gold_demand_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the trip count per pickup zone, with zone names, busiest first."""
    demand_df = marts.build_demand_by_zone(
        _read_clean_trips(spark, data_dir), read_dataset(spark, data_dir, "zones")
    )
    return _save_and_read_mart(marts.BY_ZONE, demand_df).orderBy(
        F.desc("total_trips"), F.asc_nulls_last("pulocationid")
    )


def gold_fare_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the average fare and trip count per one-mile distance bucket."""
    return _save_and_read_mart(
        marts.BY_DISTANCE,
        marts.build_fare_by_distance(_read_clean_trips(spark, data_dir)),
    ).orderBy("distance_bucket")


def date_range_hourly_demand(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 1, 29),
    end_date: date = date(2024, 2, 4),
) -> DataFrame:
    """Write the clean table, then compute hourly demand for a date range using partition pruning."""
    tables = TripTables(Lakehouse.scratch(spark))
    tables.clean.overwrite(_read_clean_trips(spark, data_dir))
    return marts.compute_hourly_demand(read_date_range(tables, start_date, end_date))


def top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 pickup zones by trip count."""
    return marts.get_busiest_zones(
        marts.build_demand_by_zone(
            _read_clean_trips(spark, data_dir), read_dataset(spark, data_dir, "zones")
        )
    )


def borough_demand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's share of pickups and its number of top-20 zones."""
    demand_df = marts.build_demand_by_zone(
        _read_clean_trips(spark, data_dir), read_dataset(spark, data_dir, "zones")
    )
    return marts.compute_borough_shares(stage(demand_df))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours of day with the most trips, the fewest trips and the highest average fare."""
    return marts.find_hourly_extremes(
        marts.build_trips_by_hour(_read_clean_trips(spark, data_dir))
    )


def distance_bucket_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag distance buckets with small sample sizes and compute the cumulative share of trips by distance."""
    return marts.compute_bucket_coverage(
        marts.build_fare_by_distance(_read_clean_trips(spark, data_dir))
    )


def flat_fare_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect flat rates by flagging distance buckets where most trips have the same fare."""
    return marts.detect_flat_fares(_read_clean_trips(spark, data_dir))


def airport_share_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly share and fares of airport trips, to check whether they explain high early-morning fares."""
    return zones.compute_airport_share(
        _read_clean_trips(spark, data_dir), read_dataset(spark, data_dir, "zones")
    )


def zone_pair_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, average fare and average distance per origin-destination pair."""
    return zones.compute_origin_destination_demand(
        _read_clean_trips(spark, data_dir), read_dataset(spark, data_dir, "zones")
    )


def unmatched_zone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip zone IDs that do not resolve to a name in the lookup table, with affected trip counts."""
    return zones.find_unmatched_zones(
        _read_clean_trips(spark, data_dir), read_dataset(spark, data_dir, "zones")
    )


def enrich_trip_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each clean trip with its pickup and dropoff zone and borough."""
    enriched_df = zones.add_zone_names(
        _read_clean_trips(spark, data_dir), read_dataset(spark, data_dir, "zones")
    )
    location_columns = [
        column
        for prefix, join_key in zones.LOCATION_ID_COLUMNS.items()
        for column in (join_key, f"{prefix}_zone", f"{prefix}_borough")
    ]
    return enriched_df.select("trip_id", PICKUP, "fare_amount", *location_columns)
