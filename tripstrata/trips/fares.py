"""Fare outlier detection with IQR fences: global, per segment and iterative."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.numbers import sum_if
from tripstrata.operators import outliers
from tripstrata.operators.frames import aggregate_to_rows, create_report_df
from tripstrata.operators.outliers import EXACT, RANK_ERROR, Fences
from tripstrata.sources.scratch import stage
from tripstrata.trips.cleaning import CAPS
from tripstrata.trips.zones import flag_airport_trips

FARE = "fare_amount"
_CLEAN_FARE_RANGE = (0.0, float(CAPS[FARE]))


def compute_fare_fences(clean: DataFrame, rank_error: float = RANK_ERROR) -> Fences:
    """Compute global outlier fences over all fares."""
    return outliers.compute_fences(
        clean, FARE, rank_error, usual_range=_CLEAN_FARE_RANGE
    )


def count_trips_by_fare(clean: DataFrame, *by: str) -> DataFrame:
    """Count `trips` per distinct fare. The result is enough for exact fences and much smaller than the input."""
    return clean.groupBy(*by, FARE).agg(F.count("*").alias("trips"))


def compute_fare_fences_from_counts(fare_counts: DataFrame) -> Fences:
    """Compute exact fences from the output of `count_trips_by_fare`."""
    return outliers.compute_fences(
        fare_counts, FARE, EXACT, weight="trips", usual_range=_CLEAN_FARE_RANGE
    )


def filter_fare_outliers(clean: DataFrame, fences: Fences) -> DataFrame:
    """Return the trips whose fare is outside the fences."""
    return clean.filter(fences.exclude(FARE))


def summarize_outliers(outlier_trips: DataFrame, fences: Fences) -> DataFrame:
    """Return one row with the quartiles used and the outlier count, percentage, mean fare and revenue."""
    return outliers.summarise_outliers(outlier_trips, FARE, fences).select(
        F.lit(fences.value_count).cast("bigint").alias("clean_trips"),
        *fences.columns("q1", "q3"),
        F.col("outlier_count").alias("outlier_trips"),
        "outlier_pct",
        F.col("outlier_mean").alias("avg_fare"),
        F.col("outlier_sum").alias("revenue"),
    )


def flag_outliers_per_segment(
    clean: DataFrame, by: Sequence[str], rank_error: float = RANK_ERROR
) -> DataFrame:
    """Add per-segment fences and `is_outlier` to each trip. The input is read twice, so persist it first."""
    fences = outliers.compute_segment_fences(
        clean, FARE, by, rank_error, usual_range=_CLEAN_FARE_RANGE
    )
    return outliers.flag_outliers_by_segment(clean, FARE, by, fences)


def count_outliers_per_segment(
    clean: DataFrame, by: Sequence[str], rank_error: float = RANK_ERROR
) -> DataFrame:
    """Return each segment's trip count, quartiles and exact outlier count for those quartiles."""
    return (
        flag_outliers_per_segment(clean, by, rank_error)
        .groupBy(*by, "q1", "q3")
        .agg(
            F.count("*").alias("total_trips"),
            F.count_if("is_outlier").alias("outlier_trips"),
        )
        .select(*by, "total_trips", "q1", "q3", "outlier_trips")
    )


def summarize_outliers_by_trip_type(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Summarize outliers for airport and non-airport trips, using exact global fences."""
    counts = stage(count_trips_by_fare(flag_airport_trips(clean, zones), "is_airport"))
    is_outlier = compute_fare_fences_from_counts(counts).exclude(FARE)
    trips = F.col("trips")
    type_aggregates = (
        {
            "trip_type": F.lit(trip_type),
            "total_trips": sum_if(matches_type, trips),
            "outlier_trips": sum_if(matches_type & is_outlier, trips),
            "outlier_revenue": sum_if(matches_type & is_outlier, trips * F.col(FARE)),
            "share_of_outliers": F.try_divide(
                sum_if(matches_type & is_outlier, trips), sum_if(is_outlier, trips)
            ),
        }
        for trip_type, matches_type in {
            "airport": F.col("is_airport"),
            "other": ~F.col("is_airport"),
        }.items()
    )
    return aggregate_to_rows(counts, type_aggregates).filter("total_trips > 0")


def trim_fare_outliers(clean: DataFrame) -> DataFrame:
    """Iteratively remove outliers and recompute the fences until no outliers remain.

    Returns one row per iteration. The final iteration removes nothing.
    """
    iterations = enumerate(
        outliers.trim_until_stable(clean, FARE, usual_range=_CLEAN_FARE_RANGE), start=1
    )
    return create_report_df(
        clean.sparkSession,
        [
            (round_no, fences.value_count, fences.q1, fences.q3, removed)
            for round_no, (fences, removed) in iterations
        ],
        "round_no int, trips_in bigint, q1 double, q3 double, removed bigint",
    )
