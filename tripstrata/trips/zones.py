"""Zone lookup loading, pickup and dropoff zone enrichment, and zone-based metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.operators.joins import broadcast_if_small, enrich
from tripstrata.operators.validation import require_unique
from tripstrata.sources.landing import read_csv
from tripstrata.trips.cleaning import PICKUP

LOCATION_ID_COLUMNS = {"pickup": "pulocationid", "dropoff": "dolocationid"}
_TEXT_COLUMNS = ("borough", "zone", "service_zone")


def read_zone_lookup(
    spark: SparkSession,
    path: str,
    check_unique: bool = False,
    empty_as_null: bool = False,
) -> DataFrame:
    """Read the zone lookup from CSV. `check_unique` fails on duplicate IDs, which would duplicate trips in joins."""
    raw = read_csv(spark, path, _TEXT_COLUMNS)
    zones = raw.selectExpr("CAST(locationid AS BIGINT) AS locationid", *_TEXT_COLUMNS)
    if check_unique:
        require_unique(zones, "locationid")
    return zones.replace("", None) if empty_as_null else zones


def _join_pickup_dropoff_zones(
    df: DataFrame, zones: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    for trip_end, join_key in LOCATION_ID_COLUMNS.items():
        df = enrich(
            df,
            zones,
            join_key,
            "locationid",
            {f"{trip_end}_{name}": expr for name, expr in columns.items()},
        )
    return df


def add_zone_names(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup and dropoff zone and borough. Trips with an unmatched ID are kept with null names."""
    return _join_pickup_dropoff_zones(
        trips, broadcast_if_small(zones), {"zone": "zone", "borough": "borough"}
    )


def flag_airport_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add `is_airport`: whether the trip starts or ends in a zone whose service zone is 'Airport'."""
    enriched = _join_pickup_dropoff_zones(
        trips, broadcast_if_small(zones), {"at_airport": "service_zone = 'Airport'"}
    )
    flagged = enriched.withColumn(
        "is_airport", F.expr("(pickup_at_airport OR dropoff_at_airport) IS TRUE")
    )
    return flagged.drop("pickup_at_airport", "dropoff_at_airport")


def compute_airport_share(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the share of airport trips and the mean airport and non-airport fares per hour of day."""
    return (
        flag_airport_trips(clean, zones)
        .groupBy(F.hour(PICKUP).alias("pickup_hour"))
        .agg(
            F.expr("count(*) AS total_trips"),
            F.expr("count_if(is_airport) AS airport_trips"),
            F.expr("count_if(is_airport) / count(*) AS airport_share"),
            F.expr("avg(fare_amount) FILTER (WHERE is_airport) AS airport_avg_fare"),
            F.expr("avg(fare_amount) FILTER (WHERE NOT is_airport) AS other_avg_fare"),
        )
    )


def compute_origin_destination_demand(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the trip count, mean fare and mean distance per origin-destination pair.

    Zone names are joined after aggregation.
    """
    pairs = clean.groupBy(*LOCATION_ID_COLUMNS.values()).agg(
        F.count("*").alias("total_trips"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"),
    )
    enriched = _join_pickup_dropoff_zones(pairs, zones, {"zone": "zone"})
    return enriched.select(
        *LOCATION_ID_COLUMNS.values(),
        "pickup_zone",
        "dropoff_zone",
        "total_trips",
        "avg_fare",
        "avg_distance",
    )


def find_unmatched_zones(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the trip location IDs that the lookup cannot resolve, with their `problem`, `pickups` and `dropoffs`."""
    location_counts = (
        clean.unpivot([], list(LOCATION_ID_COLUMNS.values()), "trip_end", "locationid")
        .groupBy("locationid")
        .agg(
            *[
                F.count_if(F.col("trip_end") == key).alias(f"{trip_end}s")
                for trip_end, key in LOCATION_ID_COLUMNS.items()
            ]
        )
    )
    problem = F.expr("""CASE WHEN locationid IS NULL THEN 'null_id'
                WHEN named IS NULL THEN 'not_in_lookup'
                WHEN NOT named THEN 'unnamed' END AS problem""")
    enriched = enrich(
        location_counts,
        zones,
        "locationid",
        "locationid",
        {"named": "zone IS NOT NULL AND borough IS NOT NULL"},
    )
    return enriched.select("locationid", problem, "pickups", "dropoffs").filter(
        "problem IS NOT NULL"
    )
