"""Partially update an existing lakehouse: reload a month, correct trips or delete withdrawn trips.

Each job is idempotent, keeps bronze, silver and the three marts in sync, and cleans only the affected rows.
New fares shift the fences for every trip, so call `gold.refresh_outliers` after the last job.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.operators.frames import union_by_name
from tripstrata.operators.merge import RowSelector, listed, select_where
from tripstrata.operators.rules import Rule
from tripstrata.plans import amendments
from tripstrata.plans.bronze import DEFAULT_SOURCE
from tripstrata.plans.gold import marts_following
from tripstrata.plans.merging import replace_rows
from tripstrata.plans.silver import finish_rewrite, split_trips_for_write, write_silver
from tripstrata.plans.together import run_concurrently
from tripstrata.plans.trip_tables import TripTables
from tripstrata.sources import files, schemas
from tripstrata.sources.landing import add_lineage, delivery_folder, read_landed
from tripstrata.sources.scratch import staged
from tripstrata.trips.cleaning import (
    CLEANING_RULES,
    SilverRows,
    source_columns,
    split_trips,
)
from tripstrata.trips.marts import MART_INPUT_COLUMNS


def _replace_in_silver(
    tables: TripTables,
    selector: RowSelector,
    new_rows: SilverRows,
    clustered_dfs: Sequence[DataFrame] = (),
) -> None:
    """Replace the selected silver rows with `new_rows` and the clean trips in `clustered_dfs`, and update the marts."""
    with (
        staged(new_rows.clean) as added_df,
        staged(
            selector.chosen(tables.clean.read()).select(
                *MART_INPUT_COLUMNS, "pickup_date"
            )
        ) as removed_df,
        marts_following(tables, removed_df, union_by_name([added_df, *clustered_dfs])),
    ):
        run_concurrently(
            tables.spark,
            partial(
                replace_rows,
                tables.clean,
                selector,
                added_df,
                removed_df,
                clustered_dfs,
            ),
            partial(replace_rows, tables.rejected, selector, new_rows.rejected),
            partial(replace_rows, tables.set_aside, selector, new_rows.set_aside),
        )


def _list_extra_source_files(tables: TripTables, month: date) -> list[str]:
    """List a month's source files outside its delivery folder, such as streamed files, that still exist."""
    in_delivery = F.col("_source_file").contains(f"{delivery_folder('', month)}/")
    source_files_df = (
        tables.raw.read()
        .filter((F.col("file_month") == month) & ~in_delivery)
        .select("_source_file")
        .distinct()
    )
    return [
        path
        for (path,) in source_files_df.collect()
        if files.exists(tables.spark, unquote(path))
    ]


def reload_month(
    tables: TripTables,
    month: date,
    source: str = DEFAULT_SOURCE,
    rules: Sequence[Rule] = CLEANING_RULES,
) -> None:
    """Load a new or republished month without reading other deliveries. Corrections and withdrawals are preserved.

    File months do not align exactly with pickup dates, so every date partition containing the month's
    old or new rows is rewritten. Rows from other files in those partitions are preserved.
    """
    finish_rewrite(tables)
    landed_df = add_lineage(
        read_landed(tables.spark, delivery_folder(tables.trips_landing, month)), source
    )
    in_month = F.col("file_month") == month
    if not landed_df.filter(~F.col("file_month").eqNullSafe(month)).isEmpty():
        raise ValueError(
            f"the delivery of {month} holds rows that are filed under another month"
        )
    replace_rows(
        tables.raw,
        select_where(
            in_month
            & ~F.col("_source_file").isin(_list_extra_source_files(tables, month))
        ),
        landed_df,
    )
    selector = select_where(in_month)
    _replace_in_silver(
        tables,
        selector,
        *split_trips_for_write(
            amendments.apply_amendments(tables, tables.raw.read(), selector), rules
        ),
    )


def correct_trips(
    tables: TripTables, folder: str, rules: Sequence[Rule] = CLEANING_RULES
) -> None:
    """Load landed trip updates into bronze and upsert them into silver. An older update never replaces a newer one.

    Only the latest update per trip is validated. It replaces the trip's silver rows and is routed to a table by
    the rules, with its `update_id` and lineage. A trip can therefore be inserted, fixed, moved or invalidated.
    """
    finish_rewrite(tables)
    trip_ids_df = amendments.load_amendments(
        tables.updates, schemas.TRIP_UPDATES, folder, amendments.CORRECTIONS_SOURCE
    )
    selector = listed(trip_ids_df)
    with staged(amendments.get_latest_corrections(tables, selector)) as latest_df:
        for table in tables.silver:
            table.add_columns([latest_df.schema["update_id"]])
        _replace_in_silver(tables, selector, split_trips(latest_df, rules))


def withdraw_trips(tables: TripTables, folder: str) -> None:
    """Load landed withdrawals into bronze and delete the matching trips. Null and unknown IDs are ignored."""
    finish_rewrite(tables)
    trip_ids_df = amendments.load_amendments(
        tables.withdrawals, schemas.TRIP_DELETES, folder, amendments.WITHDRAWALS_SOURCE
    )
    clean_df = tables.clean.read()
    _replace_in_silver(
        tables,
        listed(trip_ids_df),
        split_trips(clean_df[source_columns(clean_df)].limit(0)),
    )


def switch_source(
    tables: TripTables,
    scan_df: DataFrame,
    source: str,
    rules: Sequence[Rule] = CLEANING_RULES,
) -> None:
    """Rebuild the raw and silver tables from another source's file scan, replacing all rows, columns and partitions."""
    tables.raw.overwrite(add_lineage(scan_df, source))
    write_silver(tables, tables.raw.read(), rules)
