"""Incremental maintenance of a lakehouse built by the batch job."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.operators.frames import union_by_name
from tripstrata.operators.validation import row_counts
from tripstrata.plans import repairs
from tripstrata.plans.bronze import land_data_folder
from tripstrata.plans.gold import refresh_outliers
from tripstrata.plans.medallion import run_medallion
from tripstrata.plans.trip_tables import TripTables
from tripstrata.sources.datasets import read_dataset
from tripstrata.sources.lakehouse import Lakehouse
from tripstrata.sources.landing import LINEAGE_COLUMNS, delivery_folder
from tripstrata.streaming.backfill import Deliveries, backfill
from tripstrata.streaming.trip_layers import medallion_job


def _build_trip_tables(spark: SparkSession, data_dir: str) -> TripTables:
    tables = TripTables(Lakehouse.scratch(spark))
    land_data_folder(tables, data_dir)
    run_medallion(tables)
    return tables


def _land_batches(lake: Lakehouse, data_dir: str, source: str) -> Iterator[str]:
    for delivery in Deliveries(
        lake, source, read_dataset(lake.spark, data_dir, source), F.col("batch_no")
    ):
        yield delivery_folder(lake.landing(source), delivery)


def _read_marts_and_row_counts(tables: TripTables) -> DataFrame:
    marts_df = tables.read_marts().selectExpr(
        "mart AS table_name", "group_key", "total_trips", "avg_fare"
    )
    layer_tables = {
        "trips_raw": tables.raw,
        "trips_clean": tables.clean,
        "trips_rejected": tables.rejected,
    }
    counts_df = row_counts({name: table.read() for name, table in layer_tables.items()})
    return union_by_name(
        [
            marts_df,
            counts_df.unpivot([], list(layer_tables), "table_name", "total_trips"),
        ]
    )


def medallion_durable_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each batch of corrections, rerun the job, reload the first month and return the clean trips.

    Corrections persist through both the rerun and the reload, and every trip records its source file.
    """
    tables = _build_trip_tables(spark, data_dir)
    trips_df = read_dataset(spark, data_dir, "trips")
    for batch_dir in _land_batches(tables.lake, data_dir, "trip_updates"):
        repairs.correct_trips(tables, batch_dir)
    run_medallion(tables)
    if first_month := trips_df.agg(F.min("file_month")).first()[0]:
        repairs.reload_month(tables, first_month)
        refresh_outliers(tables)
    return tables.clean.read().select(*trips_df.columns, "update_id", *LINEAGE_COLUMNS)


def delete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tables, apply each batch of deletes and return the marts and per-layer row counts."""
    tables = _build_trip_tables(spark, data_dir)
    for batch_dir in _land_batches(tables.lake, data_dir, "trip_deletes"):
        repairs.withdraw_trips(tables, batch_dir)
    refresh_outliers(tables)
    return _read_marts_and_row_counts(tables)


def switch_batch_to_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream new deliveries into the batch-built tables and return the marts and per-layer row counts."""
    tables = _build_trip_tables(spark, data_dir)
    new_trips_df = read_dataset(spark, data_dir, "trip_deliveries").withColumnRenamed(
        "delivery_no", "delivery"
    )
    backfill(
        medallion_job(tables.lake),
        Deliveries(tables.lake, "trips", new_trips_df, F.col("delivery")),
    )
    refresh_outliers(tables)
    return _read_marts_and_row_counts(tables)
