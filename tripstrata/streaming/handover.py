"""Streaming ingestion into the tables built by the batch job.

The stream appends to the same tables and skips files already loaded by batch jobs. Each row records its
source file, so a micro-batch replayed after a crash replaces the rows written by the failed attempt.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.operators.frames import union_by_name
from tripstrata.operators.merge import (
    RowSelector,
    listed,
    flag_matching_keys,
    select_where,
)
from tripstrata.operators.rules import Rule
from tripstrata.plans.amendments import get_unamended_rows
from tripstrata.plans.corrections import TRIP_KEY
from tripstrata.plans.gold import marts_following
from tripstrata.plans.merging import replace_rows
from tripstrata.plans.silver import finish_rewrite, split_trips_for_write
from tripstrata.plans.together import run_concurrently
from tripstrata.plans.trip_tables import TripTables
from tripstrata.sources.files import Journal
from tripstrata.sources.landing import add_lineage
from tripstrata.sources.scratch import staged
from tripstrata.sources.tables import Table
from tripstrata.streaming.runner import StreamJob, read_landing_stream
from tripstrata.trips.cleaning import (
    CLEANING_RULES,
    IS_DUPLICATE,
    source_columns,
    with_trip_times,
)

# The `_source` value that distinguishes streamed rows from batch-loaded rows.
STREAMED_SOURCE = "trip deliveries"


def _source_file_filter(df: DataFrame) -> Column:
    """Build a predicate matching the source files of `df`. The collected list is no larger than a stream's file log."""
    return F.col("_source_file").isin(
        [name for (name,) in df.select("_source_file").distinct().collect()]
    )


@contextmanager
def _find_existing_trips(
    clean_table: Table, raw_df: DataFrame
) -> Iterator[tuple[RowSelector, DataFrame]]:
    """Yield a selector for the incoming trip ids already in the clean table, and the existing rows with those ids.

    The lookup scans only ids on the delivery's dates. Full rows are read only from files that contain a match.
    """
    file_name = F.col("_metadata.file_name")
    candidates_df = clean_table.read_partitions(
        clean_table.layout.partitions_of(with_trip_times(raw_df))
    )
    candidate_ids = candidates_df.select(
        *TRIP_KEY, *clean_table.layout.columns, file_name.alias("file_name")
    )
    with staged(
        listed(raw_df.select(*TRIP_KEY).distinct()).chosen(candidate_ids).distinct()
    ) as matches_df:
        locations = (
            matches_df.select(clean_table.layout.partition(), "file_name")
            .distinct()
            .collect()
        )
        existing_ids = listed(matches_df.select(*TRIP_KEY))
        pruned_df = clean_table.read_partitions({day for day, _ in locations}).filter(
            file_name.isin({name for _, name in locations})
        )
        yield existing_ids, existing_ids.chosen(pruned_df)


def _append_delivery(
    tables: TripTables, raw_df: DataFrame, rules: Sequence[Rule], is_replay: bool
) -> None:
    """Write a delivery. Unique trips with new ids that are already clustered by date skip comparison and shuffling."""
    batch_selector = select_where(_source_file_filter(raw_df))
    splits, clustered_dfs = split_trips_for_write(
        get_unamended_rows(tables, raw_df), rules
    )

    def write_rows(
        table: Table, df: DataFrame, preclustered_dfs: Sequence[DataFrame] = ()
    ) -> None:
        if is_replay:
            replace_rows(table, batch_selector, df, gathered=preclustered_dfs)
        else:
            table.prearranged().append(
                union_by_name([*preclustered_dfs, table.layout.arrange(df)])
            )

    with _find_existing_trips(tables.clean, raw_df) as (existing_ids, existing_df):
        unmatched_dfs = [*map(existing_ids.others, clustered_dfs)]
        candidates_df = union_by_name(
            [splits.clean, *map(existing_ids.chosen, clustered_dfs)]
        )
        with staged(
            flag_matching_keys(
                candidates_df,
                batch_selector.others(existing_df)[source_columns(raw_df)],
                IS_DUPLICATE,
            )
        ) as flagged_df:
            new_df = flagged_df.filter(f"NOT {IS_DUPLICATE}").drop(IS_DUPLICATE)
            stale_df = (
                batch_selector.chosen(tables.clean.read())
                if is_replay
                else new_df.limit(0)
            )
            with marts_following(
                tables, stale_df, union_by_name([new_df, *unmatched_dfs])
            ):
                run_concurrently(
                    tables.spark,
                    partial(write_rows, tables.raw, raw_df),
                    partial(write_rows, tables.clean, new_df, unmatched_dfs),
                    partial(write_rows, tables.rejected, splits.rejected),
                    partial(
                        write_rows,
                        tables.set_aside,
                        union_by_name(
                            [splits.set_aside, flagged_df.filter(IS_DUPLICATE)]
                        ),
                    ),
                )


def handover_job(
    tables: TripTables, rules: Sequence[Rule] = CLEANING_RULES
) -> StreamJob:
    """Stream files not yet loaded by a batch job into the existing raw tables, silver tables and marts.

    Stop the stream before running a batch job on the same tables, and recreate this job afterwards.
    """
    finish_rewrite(tables)
    attempts = Journal(tables.spark, tables.lake.progress("handover_attempts"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_replay = attempts.last() == {"batch_id": batch_id}
        attempts.append({"batch_id": batch_id})
        with staged(batch_df) as raw_df:
            _append_delivery(tables, raw_df, rules, is_replay)

    is_batch_loaded = _source_file_filter(
        tables.raw.read().filter(F.col("_source") != STREAMED_SOURCE)
    )
    stream = add_lineage(
        read_landing_stream(tables.lake, "trips"), STREAMED_SOURCE
    ).filter(~is_batch_loaded)
    return StreamJob(
        stream, process_batch, tables.lake.progress("handover"), tables.read_marts
    )
