"""Queries on the rows that cleaning retains or drops, and their rejection reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstrata.operators import accounting
from tripstrata.operators.rules import Rule
from tripstrata.plans.rule_changes import reapply_rules
from tripstrata.plans.silver import write_silver
from tripstrata.plans.trip_tables import TripTables
from tripstrata.sources.datasets import read_dataset
from tripstrata.sources.lakehouse import Lakehouse
from tripstrata.trips import cleaning
from tripstrata.trips.cleaning import CLEANING_RULES, INCOMPLETE_FLAGS, STRICT_RULES
from tripstrata.trips.quality import RULE_HISTORY, find_unreconciled_refunds

# Revised rules: the fare must exceed 1, and a duration of exactly three hours is allowed.
_RULE_REVISIONS = {
    "fare_amount <= 0": "fare_amount <= 1",
    "trip_duration_min >= 180": "trip_duration_min > 180",
}
REVISED_RULES = tuple(
    Rule.against(_RULE_REVISIONS.get(rule.name, rule.name)) for rule in CLEANING_RULES
)


def _read_counted_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.counted_trips(read_dataset(spark, data_dir, "trips"))


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarantine table: every rejected row, with all its columns and its first failed rule."""
    rejected_table = TripTables(Lakehouse.scratch(spark)).rejected
    rejected_table.overwrite(
        cleaning.rejected_trips(read_dataset(spark, data_dir, "trips"))
    )
    return rejected_table.read()


def quarantine_every_dropped_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of all dropped rows with reasons, including duplicates and rows dropped for nulls."""
    table = Lakehouse.scratch(spark).table("silver", "trips_quarantine")
    dropped_df = accounting.get_dropped_rows(
        _read_counted_trips(spark, data_dir), STRICT_RULES
    )
    table.overwrite(dropped_df.drop("pickup_ts", "dropoff_ts", "pickup_date"))
    return table.read()


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw, clean and rejected row counts and the percentage retained."""
    counts_df = accounting.reconcile(
        _read_counted_trips(spark, data_dir), CLEANING_RULES
    )
    return accounting.with_retention(
        counts_df.select("raw_rows", "clean_rows", "rejected_rows")
    )


def rejection_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows per reason, sorted by descending count."""
    return accounting.count_rejection_reasons(
        cleaning.rejected_trips(read_dataset(spark, data_dir, "trips"))
    )


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each monthly file's row count against its clean, rejected, duplicate and null-dropped rows."""
    return accounting.reconcile(
        _read_counted_trips(spark, data_dir), CLEANING_RULES, by=["file_month"]
    )


def compare_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows retained by each rule set version and the rows dropped by each added rule."""
    return accounting.compare_rule_versions(
        _read_counted_trips(spark, data_dir), RULE_HISTORY
    )


def reapply_changed_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver tables, apply the revised rules, and return the reclassified rows."""
    tables = TripTables(Lakehouse.scratch(spark))
    write_silver(tables, read_dataset(spark, data_dir, "trips"))
    moved_df = reapply_rules(tables, REVISED_RULES)
    return moved_df.select(
        "trip_id",
        "file_month",
        "fare_amount",
        "trip_distance",
        "trip_duration_min",
        "moved_to",
    )


def dedup_across_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid trips so that a record appearing in multiple monthly files counts once."""
    return cleaning.deduplicate_across_files(
        cleaning.valid_trips(read_dataset(spark, data_dir, "trips"))
    )


def flag_incomplete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clean trips with flags for a null or zero passenger count and an unknown rate code."""
    flagged_df = cleaning.flag_incomplete(
        cleaning.clean_trips(read_dataset(spark, data_dir, "trips"))
    )
    flag_columns = [flag.name for flag in INCOMPLETE_FLAGS]
    return flagged_df.select(
        "trip_id",
        "file_month",
        "passenger_count",
        "ratecodeid",
        *flag_columns,
        "incomplete",
    )


def refunded_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean trips whose fare was refunded. These overstate revenue because the refund is quarantined."""
    return find_unreconciled_refunds(read_dataset(spark, data_dir, "trips"))
