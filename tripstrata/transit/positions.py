"""Vehicle position reports: validation, deduplication and aggregation by route, area and vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.numbers import finite_or_null
from tripstrata.functions.times import hour_start
from tripstrata.operators.dedup import get_latest_per_key
from tripstrata.operators.rules import Rule, first_violated_rule, filter_valid

# In priority order. Nulls and NaNs count as violations, so every report is either valid or rejected.
POSITION_RULES = (
    Rule("no_vehicle", "vehicle_id IS NULL"),
    Rule(
        "bad_position",
        "(abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)) IS NOT TRUE",
    ),
    Rule(
        "bad_time",
        "(reported_at BETWEEN received_at - INTERVAL 30 MINUTES AND received_at) IS NOT TRUE",
    ),
)

_REPORT_KEY = ("vehicle_id", "reported_at")

CELLS_PER_DEGREE = 100


def valid_reports(messages: DataFrame) -> DataFrame:
    """Return the messages with a vehicle ID, valid coordinates and a plausible timestamp, including duplicates."""
    return filter_valid(messages, POSITION_RULES)


def rejected_reports(messages: DataFrame) -> DataFrame:
    """Return the invalid messages, with the first violated rule as `status`."""
    return messages.withColumn("status", first_violated_rule(POSITION_RULES)).filter(
        "status IS NOT NULL"
    )


def clean_reports(valid: DataFrame) -> DataFrame:
    """Deduplicate reports by vehicle and timestamp, keeping the one with the lowest message ID."""
    return get_latest_per_key(valid, _REPORT_KEY, [F.bitwise_not("message_id")])


def duplicate_reports(valid: DataFrame) -> DataFrame:
    """Return the distinct valid messages that `clean_reports` drops, with `status` set to 'duplicate'."""
    clean_ids = (
        valid.groupBy(*_REPORT_KEY)
        .agg(F.min("message_id").alias("message_id"))
        .select("message_id")
    )
    duplicates = valid.distinct().join(clean_ids, "message_id", "left_anti")
    return duplicates.withColumn("status", F.lit("duplicate"))


def latest_positions(valid: DataFrame) -> DataFrame:
    """Return the latest clean report for each vehicle."""
    return get_latest_per_key(
        valid, ["vehicle_id"], ["reported_at", F.bitwise_not("message_id")]
    )


def route_activity(clean: DataFrame) -> DataFrame:
    """Compute the report count, exact distinct vehicle count and mean of finite speeds per hour and route."""
    return clean.groupBy(
        hour_start("reported_at").alias("window_start"), "route_id"
    ).agg(
        F.count("*").alias("reports"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.avg(finite_or_null("speed")).alias("avg_speed"),
    )


def area_density(
    clean: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Count reports and estimate distinct vehicles (HyperLogLog, 1.6% standard error) per hour and grid cell."""
    return clean.groupBy(
        hour_start("reported_at").alias("window_start"),
        F.floor(F.col("latitude") * cells_per_degree).alias("lat_cell"),
        F.floor(F.col("longitude") * cells_per_degree).alias("lon_cell"),
    ).agg(
        F.count("*").alias("reports"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("vehicle_id"))).alias(
            "vehicles_estimate"
        ),
    )
