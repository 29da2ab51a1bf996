"""Bronze layer: ingest landed files into the raw table as is, adding lineage columns to every row."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.operators.validation import row_counts
from tripstrata.plans.together import run_concurrently
from tripstrata.plans.trip_tables import TripTables
from tripstrata.sources import landing
from tripstrata.sources.datasets import read_dataset

logger = logging.getLogger(__name__)

# Default value of the `_source` lineage column.
DEFAULT_SOURCE = "trip records 2024-01 to 2024-03"


class BronzeReport(NamedTuple):
    """Row counts of the landed files and the raw table."""

    rows_read: int
    rows_written: int


def land_trips(tables: TripTables, trips_df: DataFrame) -> list[str]:
    """Land trips as one delivery per `file_month`, overwriting previously landed data, and return the months."""
    return landing.land_deliveries(trips_df, tables.trips_landing, F.col("file_month"))


def land_zones(tables: TripTables, zones_df: DataFrame) -> None:
    """Write the zone lookup to the landing area as CSV, overwriting any existing copy."""
    landing.land_csv(zones_df, tables.zones_landing)


def land_data_folder(tables: TripTables, data_dir: str) -> None:
    """Write the trips and zones datasets from `data_dir` to the landing area."""
    run_concurrently(
        tables.spark,
        lambda: land_trips(tables, read_dataset(tables.spark, data_dir, "trips")),
        lambda: land_zones(tables, read_dataset(tables.spark, data_dir, "zones")),
    )


def build_bronze(tables: TripTables, source: str = DEFAULT_SOURCE) -> BronzeReport:
    """Overwrite the raw table with all landed trip files, without filtering or shuffling."""
    landed_df = landing.read_landed(tables.spark, tables.trips_landing)
    tables.raw.overwrite(landing.add_lineage(landed_df, source))
    report = BronzeReport(
        *row_counts({"rows_read": landed_df, "rows_written": tables.raw.read()}).first()
    )
    logger.info("bronze: read %d rows and wrote %d", *report)
    return report
