"""Bronze, silver and gold streaming jobs for landed trip files.

Late trips are always accepted, so there is no watermark or state store. Instead, each micro-batch is
deduplicated against the clean table, scanning only its own months and dates and shuffling only rows
with matching trip ids. When a month arrives in a single micro-batch, there are no existing rows to check.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.operators.dedup import get_new_rows
from tripstrata.operators.frames import union_by_name
from tripstrata.operators.merge import listed
from tripstrata.operators.rules import Rule
from tripstrata.plans.bronze import DEFAULT_SOURCE
from tripstrata.plans.refresh import IncrementalMarts
from tripstrata.plans.together import run_concurrently
from tripstrata.plans.trip_tables import TripTables
from tripstrata.session import grouping_keys, scale_shuffle_partitions
from tripstrata.sources.lakehouse import Lakehouse
from tripstrata.sources.landing import LINEAGE_COLUMNS, add_lineage
from tripstrata.sources.scratch import staged
from tripstrata.sources.snapshots import Load
from tripstrata.sources.tables import BatchTable
from tripstrata.streaming.handover import handover_job
from tripstrata.streaming.runner import StreamJob, read_landing_stream
from tripstrata.trips.cleaning import (
    CLEANING_RULES,
    PICKUP,
    rejected_trips,
    filter_new_trips,
    valid_trips,
    with_trip_times,
)
from tripstrata.trips.zones import read_zone_lookup

# At or above this row count, an initial pass over row hashes is cheaper than grouping full rows.
_LARGE_BATCH_ROWS = 10_000


def find_previously_saved_trips(
    table: BatchTable, valid_df: DataFrame, batch_id: int
) -> DataFrame | None:
    """Return rows from earlier micro-batches matching these trips' ids, months and dates.

    Returns None if there are no earlier rows for those months and dates.
    """
    previous_df = table.saved_before(
        batch_id,
        like=valid_df.select("file_month", F.to_date(PICKUP).alias("pickup_date")),
    )
    return (
        None
        if previous_df is None
        else listed(valid_df.select("trip_id").distinct()).chosen(previous_df)
    )


@contextmanager
def _stage_previously_saved_trips(
    table: BatchTable, valid_df: DataFrame, batch_id: int
) -> Iterator[DataFrame | None]:
    """Stage `find_previously_saved_trips` output for a large batch, grouping and joining ids in small partitions."""
    with ExitStack() as stack:
        with grouping_keys(valid_df.sparkSession), grouping_keys(table.spark):
            existing_df = find_previously_saved_trips(table, valid_df, batch_id)
            staged_df = (
                None
                if existing_df is None
                else stack.enter_context(staged(existing_df))
            )
        yield staged_df


def append_clean(
    table: BatchTable,
    raw_df: DataFrame,
    batch_id: int,
    rules: Sequence[Rule] = CLEANING_RULES,
) -> DataFrame:
    """Append and return the micro-batch's clean trips that are not already in the table."""
    valid_df = valid_trips(raw_df, rules)
    row_count = raw_df.count()
    # Configure both sessions: a micro-batch has its own, but joins with existing rows run in the table's.
    for session in (raw_df.sparkSession, table.spark):
        scale_shuffle_partitions(session, row_count)
    if row_count < _LARGE_BATCH_ROWS:
        new_df = get_new_rows(
            valid_df,
            find_previously_saved_trips(table, valid_df, batch_id),
            LINEAGE_COLUMNS,
        )
        return table.append_batch(with_trip_times(new_df), batch_id)
    with _stage_previously_saved_trips(table, valid_df, batch_id) as existing_df:
        return table.append_batch(
            with_trip_times(filter_new_trips(valid_df, existing_df)), batch_id
        )


def _append_silver(
    tables: TripTables, raw_df: DataFrame, batch_id: int, rules: Sequence[Rule]
) -> DataFrame:
    clean_df, _ = run_concurrently(
        tables.spark,
        lambda: append_clean(tables.clean, raw_df, batch_id, rules),
        lambda: tables.rejected.append_batch(rejected_trips(raw_df, rules), batch_id),
    )
    return clean_df


def bronze_job(lake: Lakehouse, source: str = DEFAULT_SOURCE) -> StreamJob:
    """Append newly landed files to `trips_raw`, adding only lineage columns."""
    table = lake.sink_table("bronze", "trips_raw")
    return StreamJob(
        add_lineage(read_landing_stream(lake, "trips"), source),
        table,
        lake.progress("stream_bronze"),
        table.read,
    )


def silver_job(lake: Lakehouse, rules: Sequence[Rule] = CLEANING_RULES) -> StreamJob:
    """Append newly landed trips to `trips_clean` and `trips_rejected`. The job's result is the union of both."""
    tables = TripTables(lake, streamed=True)
    return StreamJob(
        read_landing_stream(lake, "trips"),
        lambda batch_df, batch_id: _append_silver(tables, batch_df, batch_id, rules),
        lake.progress("stream_silver"),
        lambda: union_by_name([tables.clean.read(), tables.rejected.read()]),
    )


def medallion_job(
    lake: Lakehouse,
    source: str = DEFAULT_SOURCE,
    rules: Sequence[Rule] = CLEANING_RULES,
) -> StreamJob:
    """Stream newly landed files through the raw and silver tables into the three marts.

    Each layer reads only what the previous layer wrote for the micro-batch. The zone lookup must have landed
    before the job is created. If the batch job built the tables, the stream appends to them (see `handover`).
    """
    if TripTables(lake).set_aside.exists():
        return handover_job(TripTables(lake), rules)
    tables = TripTables(lake, streamed=True)
    marts = IncrementalMarts(tables, read_zone_lookup(lake.spark, tables.zones_landing))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        raw_df = tables.raw.append_batch(batch_df, batch_id)
        marts.add(
            _append_silver(tables, raw_df, batch_id, rules),
            Load("stream_medallion", batch_id),
        )

    stream = add_lineage(read_landing_stream(lake, "trips"), source)
    return StreamJob(
        stream, process_batch, lake.progress("stream_medallion"), tables.read_marts
    )
