"""Data profiling and quality checks that inform the cleaning rules and table partitioning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.numbers import sum_if, sum_or_zero
from tripstrata.functions.times import month_start, seconds_between
from tripstrata.operators import profiling
from tripstrata.operators.dedup import COPY_COUNT_COLUMN
from tripstrata.operators.frames import aggregate_to_rows
from tripstrata.operators.joins import broadcast_if_small
from tripstrata.operators.merge import semi_join
from tripstrata.operators.rules import Rule, passes_rules
from tripstrata.session import scale_shuffle_partitions
from tripstrata.sources.scratch import stage
from tripstrata.trips.cleaning import (
    CAPS,
    CLEANING_RULES,
    DROPOFF,
    PICKUP,
    counted_trips,
    with_trip_times,
)

# Suspicious values, counted independently of each other and before any cleaning rule is chosen.
ANOMALY_RULES = (
    Rule.against("fare_amount <= 0"),
    Rule.against("trip_distance <= 0"),
    Rule.against("passenger_count = 0"),
    Rule("passenger_count null", "passenger_count IS NULL"),
    Rule.against("ratecodeid = 99"),
    Rule("duration <= 0", "trip_duration_min <= 0"),
    Rule("duration > 3h", "trip_duration_min > 180"),
)

# The initial rule set, without fare and distance caps. With no cap to reject NaN, it is checked explicitly.
UNCAPPED_RULES = (
    Rule.against("fare_amount <= 0"),
    Rule.against("isnan(fare_amount)"),
    Rule.against("trip_distance <= 0"),
    Rule.against("isnan(trip_distance)"),
    Rule.against("trip_duration_min <= 0"),
    Rule.against("trip_duration_min >= 180"),
)

# Each later version adds one rule: the distance cap, the fare cap, and a proposed minimum fare.
_ADDED_RULES = tuple(
    map(
        Rule.against, ["trip_distance >= 100", "fare_amount >= 500", "fare_amount <= 1"]
    )
)
RULE_HISTORY = tuple(
    UNCAPPED_RULES + _ADDED_RULES[:num_added]
    for num_added in range(len(_ADDED_RULES) + 1)
)

TAIL_QUANTILES = {
    "p01": 0.01,
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p99": 0.99,
    "p999": 0.999,
}

PARTITION_CANDIDATES = {
    "file_month": ("file_month",),
    "pickup_date": ("pickup_date",),
    "pulocationid": ("pulocationid",),
    "zone_pair": ("pulocationid", "dolocationid"),
}


def profile_trips(raw: DataFrame) -> profiling.Profile:
    """Profile raw trips, adding the pickup time range and four anomaly counts to the summary."""
    duration_seconds = seconds_between(PICKUP, DROPOFF)
    anomaly_checks = {
        "fare_zero_or_negative": F.col("fare_amount") <= 0,
        "distance_zero_or_negative": F.col("trip_distance") <= 0,
        "duration_zero_or_negative": duration_seconds <= 0,
        "duration_over_3h": duration_seconds > 10_800,
    }
    return profiling.profile(
        raw,
        profiling.range_measures(PICKUP, "pickup")
        + profiling.count_measures(anomaly_checks),
    )


def measure_anomaly_impact(raw: DataFrame) -> DataFrame:
    """Compute the count and percentage of raw rows affected by each anomaly type."""
    return profiling.measure_check_impact(with_trip_times(raw), ANOMALY_RULES)


def compute_tail_quantiles(raw: DataFrame) -> DataFrame:
    """Compute central and tail quantiles of raw fares, distances and durations to guide the choice of caps."""
    return profiling.quantile_profile(with_trip_times(raw), list(CAPS), TAIL_QUANTILES)


def count_anomaly_combinations(raw: DataFrame) -> DataFrame:
    """Count raw rows per combination of fare, distance and duration state ('missing', 'low', 'high' or 'ok')."""
    states = [
        F.expr(
            f"CASE WHEN {measure} IS NULL THEN 'missing' WHEN {measure} <= 0 THEN 'low'"
            f" WHEN {measure} >= {cap} THEN 'high' ELSE 'ok' END AS {label}_state"
        )
        for label, (measure, cap) in zip(["fare", "distance", "duration"], CAPS.items())
    ]
    return with_trip_times(raw).groupBy(*states).agg(F.count("*").alias("row_count"))


def summarize_extremes(trips: DataFrame, threshold_miles: int = 50) -> DataFrame:
    """Return a one-row summary of extreme trip distances and fares."""
    # floor() returns a bigint, which would collapse the extreme distances this check looks for into one bucket.
    distance_bucket = F.expr(
        "if(abs(trip_distance) < 1e18, CAST(floor(trip_distance) AS DOUBLE), trip_distance)"
    )
    return trips.agg(
        F.count("*").alias("kept_rows"),
        F.count_if(F.col("trip_distance") > threshold_miles).alias(
            f"over_{threshold_miles}_miles"
        ),
        F.count_distinct(distance_bucket).alias("distance_buckets"),
        F.max("trip_distance").alias("max_distance"),
        *profiling.range_measures("fare_amount", "fare"),
    )


def describe_source(raw: DataFrame) -> DataFrame:
    """Summarize a candidate source in one row: size, distinct row count, pickup time range and valid row count."""
    scale_shuffle_partitions(raw.sparkSession, raw.count())
    return counted_trips(raw).agg(
        sum_or_zero(COPY_COUNT_COLUMN).alias("row_count"),
        F.lit(len(raw.columns)).alias("column_count"),
        F.count("*").alias("distinct_rows"),
        *profiling.range_measures(PICKUP, "pickup"),
        sum_if(passes_rules(CLEANING_RULES), F.col(COPY_COUNT_COLUMN)).alias(
            "valid_rows"
        ),
    )


def count_filing_delays(raw: DataFrame) -> DataFrame:
    """Count rows per file month and pickup month. `months_late` is negative if the file month is earlier."""
    return (
        raw.groupBy("file_month", month_start(PICKUP).alias("pickup_month"))
        .agg(
            F.count("*").alias("row_count"), *profiling.range_measures(PICKUP, "pickup")
        )
        .withColumn(
            "months_late",
            F.expr(
                "12 * (year(file_month) - year(pickup_month)) + month(file_month) - month(pickup_month)"
            ),
        )
    )


def compute_control_totals(clean: DataFrame) -> DataFrame:
    """Compute the trip count and fare sum per monthly file and pickup date, to reconcile a load with its source."""
    return clean.groupBy("file_month", "pickup_date").agg(
        F.count("*").alias("total_trips"), F.sum("fare_amount").alias("fare_sum")
    )


def _compute_daily_volumes(raw: DataFrame) -> DataFrame:
    counts = counted_trips(raw).groupBy("file_month", "pickup_date")
    counts = stage(
        counts.agg(
            F.sum(COPY_COUNT_COLUMN).alias("raw_rows"),
            F.count_if(passes_rules(CLEANING_RULES)).alias("total_trips"),
        )
    )
    months = counts.select("file_month").distinct()
    calendar = months.selectExpr(
        "explode(sequence(file_month, last_day(file_month))) AS pickup_date"
    )
    days = calendar.join(counts, "pickup_date", "left").groupBy("pickup_date")
    return days.agg(
        *[sum_or_zero(name).alias(name) for name in ("raw_rows", "total_trips")]
    )


def detect_daily_volume_anomalies(raw: DataFrame, factor: float = 1.5) -> DataFrame:
    """Return `raw_rows`, clean `total_trips`, their baselines and a `verdict` for each day of the file months.

    Baselines use only the other months, so a corrupt file cannot mask its own anomalies. Each month contributes
    the median of its loaded days for the same weekday. `usual_trips` is the lower median of those values and
    `usual_rows` the upper, so one corrupt month out of three does not cause false positives in the other two.

    A day is 'missing' if it has no clean trips, 'low' if its clean trips fall below the baseline by more than
    `factor`, and 'high' if its raw rows exceed the baseline by more than `factor`, as after a duplicate load.
    Otherwise it is 'ok', or 'unjudged' if there is no other month to compare with.
    """
    month = F.trunc("pickup_date", "month")
    weekday = F.weekday("pickup_date")
    days = _compute_daily_volumes(raw).withColumns({"month": month, "weekday": weekday})
    medians = days.filter("total_trips > 0").groupBy("month", "weekday")
    medians = medians.agg(
        F.median("total_trips").alias("trips"), F.median("raw_rows").alias("rows")
    )
    weekday_medians = medians.groupBy("weekday").agg(
        F.collect_list(F.struct("month", "trips", "rows")).alias("months")
    )
    other_months = F.filter("months", lambda entry: entry["month"] != F.col("month"))
    baseline_trips = F.get(
        F.sort_array(other_months["trips"]),
        F.floor((F.size(other_months) - 1) / 2).cast("int"),
    )
    baseline_rows = F.get(
        F.sort_array(other_months["rows"]),
        F.floor(F.size(other_months) / 2).cast("int"),
    )
    verdict = (
        F.when(F.col("total_trips") == 0, "missing")
        .when(baseline_trips.isNull(), "unjudged")
        .when(F.col("total_trips") * factor < baseline_trips, "low")
        .when(F.col("raw_rows") > baseline_rows * factor, "high")
        .otherwise("ok")
    )
    result_columns = {
        "usual_rows": baseline_rows,
        "usual_trips": baseline_trips,
        "verdict": verdict,
    }
    return (
        days.join(weekday_medians, "weekday", "left")
        .withColumns(result_columns)
        .drop("month", "weekday", "months")
    )


def find_unreconciled_refunds(raw: DataFrame) -> DataFrame:
    """Find refunded fares that the marts still count, as `trip_id`, `fare_amount`, `clean_rows` and `refund_rows`.

    A refund reuses the trip ID with a negated fare. Cleaning quarantines the refund but keeps the original
    charge. Both are counted in one aggregation, which avoids a many-to-many join on a heavily reused ID.
    """
    is_clean = passes_rules(CLEANING_RULES)
    is_refund = F.col("fare_amount") < 0
    refunded_ids = broadcast_if_small(
        stage(raw.filter(is_refund).select("trip_id").distinct())
    )
    return (
        counted_trips(semi_join(raw, refunded_ids))
        .groupBy("trip_id", F.abs("fare_amount").alias("fare_amount"))
        .agg(
            F.count_if(is_clean).alias("clean_rows"),
            F.count_if(is_refund).alias("refund_rows"),
        )
        .filter("clean_rows > 0 AND refund_rows > 0")
    )


def compare_partition_keys(
    clean: DataFrame, candidates: Mapping[str, Sequence[str]] = PARTITION_CANDIDATES
) -> DataFrame:
    """Compute the partition count, minimum and maximum size and largest partition's share per candidate key."""
    columns = list(dict.fromkeys(name for key in candidates.values() for name in key))
    sizes = clean.groupingSets(
        [list(key) for key in candidates.values()], *columns
    ).agg(F.grouping_id().alias("left_out"), F.count("*").alias("size"))
    candidate_aggregates = []
    for candidate, key in candidates.items():
        grouping_id = int("".join("0" if name in key else "1" for name in columns), 2)
        size = F.expr(f"if(left_out = {grouping_id}, size, NULL)")
        candidate_aggregates.append(
            {
                "candidate": F.lit(candidate),
                "partition_count": F.count(size),
                "min_rows": F.min(size),
                "max_rows": F.max(size),
                "largest_share": F.try_divide(F.max(size), F.sum(size)),
            }
        )
    return aggregate_to_rows(sizes, candidate_aggregates)
