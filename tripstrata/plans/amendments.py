"""Trip corrections and withdrawals, stored in bronze so that every silver rebuild reapplies them.

The raw table remains an unmodified copy of the monthly files. A trip's latest correction replaces all its
raw rows. A withdrawal removes the trip regardless of when it was corrected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripstrata.operators.dedup import get_latest_per_key
from tripstrata.operators.frames import union_by_name
from tripstrata.operators.merge import ALL_ROWS, RowSelector, listed
from tripstrata.operators.validation import checksums
from tripstrata.plans.corrections import TRIP_KEY, UPDATE_ORDER
from tripstrata.plans.merging import merge_into_partitions
from tripstrata.plans.trip_tables import TripTables
from tripstrata.session import scale_shuffle_partitions
from tripstrata.sources.landing import add_lineage
from tripstrata.sources.scratch import stage
from tripstrata.sources.snapshots import Load, SnapshotTable

# Values of the `_source` lineage column for the two amendment types.
CORRECTIONS_SOURCE = "trip corrections"
WITHDRAWALS_SOURCE = "trip withdrawals"


def load_amendments(
    table: SnapshotTable, schema: str, landing_dir: str, source: str
) -> DataFrame:
    """Load a landed delivery into a bronze table with lineage columns, and return its distinct trip IDs.

    The load is idempotent: a delivery is identified by its content checksum, regardless of its path.
    """
    amendments_df = (
        table.spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(landing_dir)
    )
    checksum_row = checksums({"delivery": amendments_df}).first()
    scale_shuffle_partitions(table.spark, checksum_row.row_count)
    load = Load(f"delivery {checksum_row.checksum}")
    merge_into_partitions(
        table, add_lineage(amendments_df, source), lambda df: df, load
    )
    return stage(amendments_df.select(*TRIP_KEY).dropna().distinct())


def _exclude_amended_trips(
    df: DataFrame, *amendment_tables: SnapshotTable
) -> DataFrame:
    key_dfs = [
        table.read().select(*TRIP_KEY) for table in amendment_tables if table.exists()
    ]
    if not key_dfs or not set(TRIP_KEY) <= set(df.columns):
        return df
    amended_selector = listed(stage(union_by_name(key_dfs).dropna().distinct()))
    if not amended_selector.others_apart:
        return amended_selector.others(df)
    unshuffled_df, shuffled_df = amended_selector.others_apart(df)
    return unshuffled_df.union(stage(shuffled_df))


def get_unamended_rows(tables: TripTables, raw_df: DataFrame) -> DataFrame:
    """Return the raw rows of trips that were neither corrected nor withdrawn."""
    return _exclude_amended_trips(raw_df, tables.updates, tables.withdrawals)


def get_latest_corrections(
    tables: TripTables, selector: RowSelector = ALL_ROWS
) -> DataFrame:
    """Return each selected trip's latest correction with its `update_id` and lineage, excluding withdrawn trips."""
    updates_df = tables.updates.read()
    scale_shuffle_partitions(tables.spark, updates_df.count())
    # For duplicate messages, keep the earliest ingested copy so lineage points to the original source file.
    corrections_df = selector.chosen(updates_df).selectExpr(
        "*", "-unix_micros(_ingested_at) AS _earliness"
    )
    latest_df = get_latest_per_key(
        corrections_df, TRIP_KEY, [*UPDATE_ORDER, "_earliness", "_source_file"]
    )
    return _exclude_amended_trips(
        latest_df.drop("updated_at", "batch_no", "_earliness"), tables.withdrawals
    )


def apply_amendments(
    tables: TripTables, raw_df: DataFrame, selector: RowSelector = ALL_ROWS
) -> DataFrame:
    """Build the silver input by applying the stored amendments to the selected raw rows (all by default)."""
    unamended_df = get_unamended_rows(tables, selector.chosen(raw_df))
    if not tables.updates.exists() or not set(TRIP_KEY) <= set(raw_df.columns):
        return unamended_df
    return union_by_name(
        [unamended_df, stage(selector.chosen(get_latest_corrections(tables)))]
    )
