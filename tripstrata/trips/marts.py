"""The three business data marts and the analyses derived from them.

Every mart is built from additive totals: a trip count and a fare sum per group. Rounded means cannot
be combined, but totals can be added and subtracted, so batch, incremental and streaming jobs share
these definitions and round only at the end.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.numbers import bucket
from tripstrata.operators.frames import aggregate_to_rows, union_by_name
from tripstrata.operators.joins import enrich
from tripstrata.trips.cleaning import PICKUP

BY_HOUR = "trips_by_hour"
BY_ZONE = "demand_by_zone"
BY_DISTANCE = "fare_by_distance"
MART_KEYS = {
    BY_HOUR: "pickup_hour",
    BY_ZONE: "pulocationid",
    BY_DISTANCE: "distance_bucket",
}
MART_INPUT_COLUMNS = (PICKUP, "pulocationid", "trip_distance", "fare_amount")

# With this many trips or fewer, one or two long rides can skew a bucket's mean fare.
SPARSE_BUCKET_THRESHOLD = 32

_AVG_FARE_EXPR = "round(fare_sum / total_trips, 2) AS avg_fare"


def _unpivot_mart_keys(
    clean: DataFrame, marts: Sequence[str] = tuple(MART_KEYS)
) -> DataFrame:
    keys = {
        BY_HOUR: F.hour(PICKUP),
        BY_ZONE: F.col("pulocationid"),
        BY_DISTANCE: bucket("trip_distance"),
    }
    keyed = clean.select(
        "fare_amount", *[keys[mart].cast("bigint").alias(mart) for mart in marts]
    )
    return keyed.unpivot("fare_amount", list(marts), "mart", "group_key")


def compute_mart_totals(
    clean: DataFrame, marts: Sequence[str] = tuple(MART_KEYS)
) -> DataFrame:
    """Compute `total_trips` and `fare_sum` per `mart` and `group_key` for all requested marts in one pass."""
    groups = _unpivot_mart_keys(clean, marts).groupBy("mart", "group_key")
    return groups.agg(
        F.count("*").alias("total_trips"), F.sum("fare_amount").alias("fare_sum")
    )


def compute_totals_delta(removed: DataFrame, added: DataFrame) -> DataFrame:
    """Compute the change in totals when the `removed` clean trips are replaced by the `added` ones.

    Equal fares cancel before summing, so replacing trips with themselves causes no floating-point drift.
    """
    signed = (
        _unpivot_mart_keys(df).withColumn("trips", F.lit(sign))
        for sign, df in [(-1, removed), (1, added)]
    )
    net = (
        union_by_name(signed)
        .groupBy("mart", "group_key", "fare_amount")
        .agg(F.sum("trips").alias("trips"))
    )
    groups = net.filter("trips <> 0").groupBy("mart", "group_key")
    return groups.agg(
        F.sum("trips").alias("total_trips"),
        F.expr("sum(trips * fare_amount) AS fare_sum"),
    )


def add_totals(*parts: DataFrame) -> DataFrame:
    """Sum partial totals by group, dropping groups whose trip count is zero."""
    combined = union_by_name(parts)
    measures = [
        name for name in ("total_trips", "fare_sum") if name in combined.columns
    ]
    groups = combined.groupBy(
        *[name for name in combined.columns if name not in measures]
    )
    return groups.agg(*[F.sum(name).alias(name) for name in measures]).filter(
        "total_trips <> 0"
    )


def format_mart(
    totals: DataFrame, mart: str, zones: DataFrame | None = None
) -> DataFrame:
    """Project totals to a mart's published schema. Zone names are null if no lookup is given."""
    mart_totals = totals.filter(F.col("mart") == mart)
    if mart == BY_HOUR:
        return mart_totals.selectExpr(
            "CAST(group_key AS INT) AS pickup_hour", "total_trips", _AVG_FARE_EXPR
        )
    if mart == BY_DISTANCE:
        return mart_totals.selectExpr(
            "group_key AS distance_bucket", _AVG_FARE_EXPR, "total_trips"
        )
    if zones is None:
        enriched = mart_totals.selectExpr(
            "*", "CAST(NULL AS STRING) AS zone", "CAST(NULL AS STRING) AS borough"
        )
    else:
        enriched = enrich(
            mart_totals,
            zones,
            "group_key",
            "locationid",
            {"zone": "zone", "borough": "borough"},
        )
    return enriched.selectExpr(
        "group_key AS pulocationid", "zone", "borough", "total_trips"
    )


def build_trips_by_hour(clean: DataFrame) -> DataFrame:
    """Compute the trip count and mean fare per hour of day, across all dates."""
    return format_mart(compute_mart_totals(clean, [BY_HOUR]), BY_HOUR)


def build_demand_by_zone(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips per pickup zone. Names are joined after aggregation, so a busy zone cannot skew the join."""
    return format_mart(compute_mart_totals(clean, [BY_ZONE]), BY_ZONE, zones)


def build_fare_by_distance(clean: DataFrame) -> DataFrame:
    """Compute the mean fare and trip count per one-mile distance bucket."""
    return format_mart(compute_mart_totals(clean, [BY_DISTANCE]), BY_DISTANCE)


def union_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the three published marts into one DataFrame keyed by `mart` and `group_key`."""
    keyed = (
        df.withColumns(
            {"mart": F.lit(mart), "group_key": F.col(MART_KEYS[mart]).cast("bigint")}
        )
        for mart, df in marts.items()
    )
    return union_by_name(keyed).select(
        "mart", "group_key", "zone", "borough", "total_trips", "avg_fare"
    )


def compute_hourly_demand(clean: DataFrame) -> DataFrame:
    """Compute the trip count and unrounded mean fare per pickup date and hour."""
    return clean.groupBy("pickup_date", F.hour(PICKUP).alias("pickup_hour")).agg(
        F.count("*").alias("total_trips"), F.avg("fare_amount").alias("avg_fare")
    )


def get_busiest_zones(zone_mart: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` zones by trip count, ranked in `place`. Ties are broken by lowest ID, nulls last."""
    order = [F.desc("total_trips"), F.asc_nulls_last("pulocationid")]
    top_zones = zone_mart.orderBy(*order).limit(k)
    return top_zones.select(
        F.row_number().over(Window.orderBy(*order)).alias("place"), "*"
    )


def compute_borough_shares(zone_mart: DataFrame, k: int = 20) -> DataFrame:
    """Count each borough's zones with pickups, top-`k` zones and trips, and compute its share of all trips."""
    top_zones = get_busiest_zones(zone_mart, k).selectExpr("borough", "true AS in_top")
    boroughs = (
        union_by_name([zone_mart, top_zones])
        .groupBy("borough")
        .agg(
            F.count("total_trips").alias("zones"),
            F.count("in_top").alias("top_zones"),
            F.sum("total_trips").alias("total_trips"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per borough in the lookup.
    return boroughs.withColumn(
        "trip_share", F.expr("total_trips / sum(total_trips) OVER ()")
    )


def find_hourly_extremes(hour_mart: DataFrame) -> DataFrame:
    """Find the hours with the most trips, fewest trips and highest mean fare. Ties go to the earliest hour."""
    sort_keys = {
        "most_trips": "-total_trips",
        "fewest_trips": "total_trips",
        "highest_avg_fare": "-avg_fare",
    }
    findings = (
        {
            "finding": F.lit(finding),
            "hour": F.expr(
                f"min_by(struct(pickup_hour, total_trips, avg_fare), struct({sort_key}, pickup_hour))"
            ),
        }
        for finding, sort_key in sort_keys.items()
    )
    return (
        aggregate_to_rows(hour_mart, findings)
        .filter("hour IS NOT NULL")
        .select("finding", "hour.*")
    )


def compute_bucket_coverage(
    distance_mart: DataFrame, sparse_threshold: int = SPARSE_BUCKET_THRESHOLD
) -> DataFrame:
    """Flag sparse distance buckets as `thin` and compute the cumulative trip count and share."""
    # An unpartitioned window is safe here: the distance cap limits the mart to 100 rows.
    cumulative_window = Window.orderBy("distance_bucket")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    trip_sum = F.sum("total_trips")
    return distance_mart.select(
        "distance_bucket",
        "total_trips",
        (F.col("total_trips") <= sparse_threshold).alias("thin"),
        trip_sum.over(cumulative_window).alias("cumulative_trips"),
        (trip_sum.over(cumulative_window) / trip_sum.over(full_window)).alias(
            "cumulative_share"
        ),
    )


def detect_flat_fares(
    clean: DataFrame, sparse_threshold: int = SPARSE_BUCKET_THRESHOLD
) -> DataFrame:
    """Find the most frequent fare per one-mile distance bucket.

    The fare is flagged `flat` if the bucket is not sparse and more than half of its trips pay that fare.
    """
    return (
        clean.groupBy(bucket("trip_distance").alias("distance_bucket"), "fare_amount")
        .agg(F.count("*").alias("trips"))
        .groupBy("distance_bucket")
        .agg(
            F.sum("trips").alias("total_trips"),
            F.expr("min_by(fare_amount, struct(-trips, fare_amount)) AS common_fare"),
            F.max("trips").alias("common_fare_trips"),
        )
        .withColumn(
            "flat",
            F.expr(
                f"2 * common_fare_trips > total_trips AND total_trips > {sparse_threshold}"
            ),
        )
    )
