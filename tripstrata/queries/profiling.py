"""Data profiling of raw trips before cleaning."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.operators import profiling
from tripstrata.operators.frames import union_by_name
from tripstrata.plans.quality_report import build_quality_report
from tripstrata.sources import catalog
from tripstrata.sources.datasets import (
    dataset_path,
    read_with_file_schema,
    read_dataset,
)
from tripstrata.sources.lakehouse import Lakehouse
from tripstrata.trips import quality
from tripstrata.trips.cleaning import clean_trips

logger = logging.getLogger(__name__)


def profile_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dataset size, pickup range and anomaly counts. Log column types, null counts, statistics and a preview."""
    profile = quality.profile_trips(read_with_file_schema(spark, data_dir, "trips"))
    for section in ("column_types", "null_counts", "statistics", "preview"):
        logger.info(
            "%s: %s",
            section,
            [row.asDict() for row in getattr(profile, section).collect()],
        )
    return profile.summary


def profile_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the null count of each column."""
    return profiling.null_counts(read_with_file_schema(spark, data_dir, "trips"))


def profile_column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min and max of each numeric column."""
    return profiling.column_statistics(read_with_file_schema(spark, data_dir, "trips"))


def profile_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null, blank and padded counts, maximum length, min and max of each string column."""
    return profiling.text_statistics(read_with_file_schema(spark, data_dir, "trips"))


def profile_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of fare, distance and duration to support the cleaning thresholds."""
    return quality.compute_tail_quantiles(read_dataset(spark, data_dir, "trips"))


def profile_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to rule out partition keys that would produce small files."""
    return profiling.estimate_cardinalities(
        read_with_file_schema(spark, data_dir, "trips")
    )


def rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of rows affected by each anomaly type."""
    return quality.measure_anomaly_impact(read_dataset(spark, data_dir, "trips"))


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-occurring rule violations, which explain why per-rule counts sum to more than the rejected rows."""
    return quality.count_anomaly_combinations(read_dataset(spark, data_dir, "trips"))


def extreme_value_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the extreme distances and fares that pass validation when their upper bounds are removed."""
    return quality.summarize_extremes(
        clean_trips(read_dataset(spark, data_dir, "trips"), quality.UNCAPPED_RULES)
    )


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register both trip sources in a dedicated catalog schema and profile each table in it."""
    lake = Lakehouse.scratch(spark)
    schema = lake.schema("sources")
    catalog.create_schema(spark, schema, f"{lake.root}/sources")
    for source in ("trips", "zip_trips"):
        catalog.register_parquet(spark, schema, source, dataset_path(data_dir, source))
    table_names = catalog.list_tables(spark, schema)
    logger.info(
        "schemas: %s; tables in %s: %s",
        catalog.list_schemas(spark),
        schema,
        table_names,
    )
    return union_by_name(
        quality.describe_source(spark.table(f"{schema}.{name}")).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in table_names
    )


def lineage_month_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source file month with pickup month to identify late-arriving records and out-of-range dates."""
    return quality.count_filing_delays(read_dataset(spark, data_dir, "trips"))


def daily_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows and clean trips for each day of the source file months, flagging missing, low or high volume."""
    return quality.detect_daily_volume_anomalies(read_dataset(spark, data_dir, "trips"))


def partition_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate partition keys for the clean table by partition count, size and skew."""
    return quality.compare_partition_keys(
        clean_trips(read_dataset(spark, data_dir, "trips"))
    )


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quality report, one row per metric: profile, anomalies, rules, cleaning, sparse buckets, outliers."""
    return build_quality_report(read_with_file_schema(spark, data_dir, "trips"))
