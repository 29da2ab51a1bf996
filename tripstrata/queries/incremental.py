"""Incremental updates to existing tables, without a full rebuild."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.operators.frames import create_report_df
from tripstrata.plans import corrections
from tripstrata.plans.bronze import land_trips
from tripstrata.plans.refresh import IncrementalMarts, recompute_fences_by_month
from tripstrata.plans.repairs import correct_trips
from tripstrata.plans.silver import write_silver
from tripstrata.plans.trip_tables import TripTables
from tripstrata.sources.datasets import dataset_path, read_dataset
from tripstrata.sources.lakehouse import Lakehouse
from tripstrata.sources.snapshots import Load, SnapshotTable
from tripstrata.sources.tables import SchemaMismatch
from tripstrata.trips.cleaning import BOOKKEEPING_COLUMNS, clean_trips

logger = logging.getLogger(__name__)


def _create_trips_table(spark: SparkSession, data_dir: str) -> SnapshotTable:
    table = corrections.get_current_trips_table(Lakehouse.scratch(spark))
    table.overwrite(read_dataset(spark, data_dir, "trips"))
    return table


def upsert_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips table, upsert all updates, and return the merged table."""
    table = _create_trips_table(spark, data_dir)
    corrections.merge_trip_updates(table, read_dataset(spark, data_dir, "trip_updates"))
    return table.read()


def audit_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all updates, then diff the two snapshots to list inserted and updated trips, excluding no-op updates."""
    table = _create_trips_table(spark, data_dir)
    updates_df = read_dataset(spark, data_dir, "trip_updates")
    previous_version = table.version()
    corrections.merge_trip_updates(table, updates_df)
    return corrections.changed_trips(
        table.read(previous_version), table.read(), among=updates_df
    )


def rollback_last_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the earlier update batches, then merge and roll back the last batch, and return the restored table."""
    table = _create_trips_table(spark, data_dir)
    updates_df = read_dataset(spark, data_dir, "trip_updates")
    is_last_batch = F.col("batch_no") == updates_df.agg(F.max("batch_no")).first()[0]
    corrections.merge_trip_updates(table, updates_df.filter(~is_last_batch))
    corrections.merge_trip_updates(table, updates_df.filter(is_last_batch))
    corrections.roll_back(table, table.version())
    return table.read()


def merge_silver_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver tables, merge the updates into them, and return the clean table."""
    tables = TripTables(Lakehouse.scratch(spark))
    write_silver(tables, read_dataset(spark, data_dir, "trips"))
    correct_trips(tables, dataset_path(data_dir, "trip_updates"))
    return tables.clean.read().drop(*BOOKKEEPING_COLUMNS)


def refresh_gold_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each ingested month into the marts, replay the last month, and return the union of the marts."""
    tables = TripTables(Lakehouse.scratch(spark))
    months = land_trips(tables, read_dataset(spark, data_dir, "trips"))
    for month in [*months, months[-1]]:
        IncrementalMarts(tables).add_month(month)
    return tables.read_marts().drop("zone", "borough")


def refresh_gold_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, refresh them using only the updated trips, and return their union."""
    tables = TripTables(Lakehouse.scratch(spark))
    trips_df = read_dataset(spark, data_dir, "trips")
    marts = IncrementalMarts(tables)
    marts.add(clean_trips(trips_df), Load("trips"))
    marts.correct(
        trips_df, read_dataset(spark, data_dir, "trip_updates"), Load("trip_updates")
    )
    return tables.read_marts().drop("zone", "borough")


def refresh_outliers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the IQR fences after each monthly load and count earlier trips whose outlier status changes."""
    clean_df = clean_trips(read_dataset(spark, data_dir, "trips"))
    history = recompute_fences_by_month(TripTables(Lakehouse.scratch(spark)), clean_df)
    return create_report_df(
        spark,
        [
            (month, fences.value_count, fences.q1, fences.q3, *counts)
            for month, fences, *counts in history
        ],
        "file_month date, total_trips bigint, q1 double, q3 double, outlier_trips bigint, changed_trips bigint",
    )


def append_with_schema_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the full trips dataset to the ZIP code trips, first with schema enforcement, then with schema evolution.

    Returns the non-null count of each column after each attempt.
    """
    table = Lakehouse.scratch(spark).table("bronze", "all_trips")
    table.overwrite(read_dataset(spark, data_dir, "zip_trips"))
    report_rows = []
    for attempt, evolve_schema in enumerate([False, True], start=1):
        try:
            table.append(read_dataset(spark, data_dir, "trips"), evolve_schema)
            accepted = True
        except SchemaMismatch as exc:
            logger.info("%s", exc)
            accepted = False
        table_df = table.read()
        row_count, *non_null_counts = table_df.agg(
            F.count("*"), *map(F.count, table_df.columns)
        ).first()
        report_rows += [
            (attempt, name, accepted, row_count, count)
            for name, count in zip(table_df.columns, non_null_counts)
        ]
    return create_report_df(
        spark,
        report_rows,
        "attempt int, column_name string, accepted boolean, table_rows bigint, non_null_rows bigint",
    )
