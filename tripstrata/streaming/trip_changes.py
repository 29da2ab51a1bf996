"""Streaming jobs that deduplicate and upsert trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.plans.corrections import (
    UPDATE_ORDER,
    get_current_trips_table,
    merge_trip_updates,
)
from tripstrata.sources.lakehouse import Lakehouse
from tripstrata.sources.snapshots import Load
from tripstrata.streaming.runner import StreamJob, read_landing_stream
from tripstrata.streaming.watermarks import ROCKSDB_STATE_SETTINGS, deduplicate_stream
from tripstrata.trips.cleaning import PICKUP, valid_trips


def dedup_job(lake: Lakehouse, watermark_delay: str = "35 days") -> StreamJob:
    """Append deduplicated valid trips to `trips_once`, keeping the `file_month` of the first delivery.

    State is retained for `watermark_delay`, and older rows are dropped as late data. The default is
    long enough to catch a record that is resent in the next monthly file.
    """
    table = lake.batch_table("silver", "trips_once")
    deduped_df = deduplicate_stream(
        valid_trips(read_landing_stream(lake, "trips")),
        PICKUP,
        watermark_delay,
        ignore=["file_month"],
    )
    return StreamJob(
        deduped_df,
        table.append_batch,
        lake.progress("trips_once"),
        table.read,
        "update",
        ROCKSDB_STATE_SETTINGS,
    )


def seed_upsert_target(lake: Lakehouse, trips: DataFrame) -> None:
    """Seed the upsert target with `trips`, adding null columns that track the last update applied to each row."""
    tracking_cols = {
        "updated_at": F.lit(None).cast("timestamp_ntz"),
        "update_id": F.lit(None).cast("bigint"),
    }
    get_current_trips_table(lake).overwrite(trips.withColumns(tracking_cols))


def upsert_job(lake: Lakehouse) -> StreamJob:
    """Merge landed trip updates into the versioned trips table. An older update never overwrites a newer one."""
    table = get_current_trips_table(lake)
    if table.exists() and not set(UPDATE_ORDER) <= set(table.read().columns):
        raise ValueError(
            f"{table.name} cannot tell old changes from new ones; save it with seed_upsert_target"
        )
    return StreamJob(
        read_landing_stream(lake, "trip_updates").drop("batch_no"),
        lambda batch_df, batch_id: merge_trip_updates(
            table, batch_df, Load("trip_updates", batch_id)
        ),
        lake.progress("trip_updates"),
        lambda: table.read().drop(*UPDATE_ORDER),
    )
