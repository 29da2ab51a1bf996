"""Queries for fare outlier detection and fare modeling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.operators.frames import create_report_df
from tripstrata.operators.outliers import EXACT
from tripstrata.plans.gold import publish_outliers
from tripstrata.plans.trip_tables import TripTables
from tripstrata.sources.datasets import read_dataset
from tripstrata.sources.lakehouse import Lakehouse
from tripstrata.sources.scratch import stage, staged
from tripstrata.trips import fares, pricing
from tripstrata.trips.cleaning import PICKUP, clean_trips
from tripstrata.trips.fares import FARE
from tripstrata.trips.zones import LOCATION_ID_COLUMNS


def _read_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trips(read_dataset(spark, data_dir, "trips"))


def fare_iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate quartiles and IQR fences of all clean fares."""
    fences = fares.compute_fare_fences(_read_clean_trips(spark, data_dir))
    count_df = create_report_df(spark, [(fences.value_count,)], "clean_trips bigint")
    quartiles_df = count_df.select("*", *fences.columns("q1", "q3"))
    return quartiles_df.select(
        "*", F.expr("q3 - q1 AS iqr"), *fences.columns("lower_bound", "upper_bound")
    )


def gold_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fare outlier table using approximate quartiles, and return its rows with those quartiles."""
    tables = TripTables(Lakehouse.scratch(spark))
    clean_df = _read_clean_trips(spark, data_dir)
    report = publish_outliers(tables, clean_df, fares.compute_fare_fences(clean_df))
    return tables.outliers.read().select("*", *report.fences.columns("q1", "q3"))


def outlier_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share, mean fare and revenue of fare outliers."""
    clean_df = stage(_read_clean_trips(spark, data_dir).select(FARE))
    fences = fares.compute_fare_fences(clean_df)
    return fares.summarize_outliers(
        fares.filter_fare_outliers(clean_df, fences), fences
    )


def fare_outliers_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fare outliers using exact quartiles, so audited runs are reproducible on any cluster."""
    clean_df = stage(
        _read_clean_trips(spark, data_dir).select(
            "trip_id", "file_month", PICKUP, "trip_distance", FARE
        )
    )
    fences = fares.compute_fare_fences(clean_df, EXACT)
    return fares.filter_fare_outliers(clean_df, fences).select(
        "*", *fences.columns("lower_bound", "upper_bound")
    )


def segmented_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fare outliers within each rate code, to avoid flagging typical airport fares."""
    clean_df = stage(
        _read_clean_trips(spark, data_dir).select(
            "trip_id", "file_month", "ratecodeid", "trip_distance", FARE
        )
    )
    flagged_df = fares.flag_outliers_per_segment(clean_df, ["ratecodeid"], EXACT)
    return flagged_df.filter("is_outlier").select(
        *clean_df.columns, "lower_bound", "upper_bound"
    )


def zone_pair_fences_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate fare quartiles and outlier counts for each origin-destination pair."""
    zone_columns = list(LOCATION_ID_COLUMNS.values())
    return fares.count_outliers_per_segment(
        stage(_read_clean_trips(spark, data_dir).select(*zone_columns, FARE)),
        zone_columns,
    )


def outliers_by_trip_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fare outliers for airport and non-airport trips, using global fences."""
    return fares.summarize_outliers_by_trip_type(
        _read_clean_trips(spark, data_dir), read_dataset(spark, data_dir, "zones")
    )


def iterative_fence_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively trim outliers until none remain, converging on the range of typical fares."""
    return fares.trim_fare_outliers(_read_clean_trips(spark, data_dir))


def fare_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the base fare, per-mile rate and per-minute rate to all clean trips."""
    return pricing.fit_tariff(_read_clean_trips(spark, data_dir))


def fare_residual_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each fare in the latest monthly file against a model trained only on earlier files."""
    latest_month = (
        read_dataset(spark, data_dir, "trips").agg(F.max("file_month")).first()[0]
    )
    output_columns = ["trip_id", "trip_distance", FARE]
    clean_df = stage(
        _read_clean_trips(spark, data_dir).select(
            *output_columns, "trip_duration_min", "ratecodeid", "file_month"
        )
    )
    return pricing.score_month(clean_df, latest_month).select(
        *output_columns, "expected_fare", "suspect"
    )


def trip_type_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trips into four types by distance, duration and fare, numbered in ascending fare order."""
    with staged(
        _read_clean_trips(spark, data_dir).select(*pricing.TYPE_FEATURES.values())
    ) as clean_df:
        clusters = pricing.fit_trip_types(clean_df)
    return create_report_df(
        spark,
        [
            (cluster_id, *cluster.centre, cluster.size)
            for cluster_id, cluster in enumerate(clusters, start=1)
        ],
        "cluster int, log_distance double, log_minutes double, log_fare double, total_trips bigint",
    )


def outliers_by_learned_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact fare quartiles and outlier counts per trip cluster, for sources without a usable rate code."""
    clean_df = stage(
        _read_clean_trips(spark, data_dir).select(*pricing.TYPE_FEATURES.values())
    )
    labeled_df = pricing.label_trip_types(clean_df, pricing.fit_trip_types(clean_df))
    return fares.count_outliers_per_segment(labeled_df, ["cluster"], EXACT)
