"""Gold layer: build three marts and the fare outlier table from the clean table."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tripstrata.operators.dedup import COPY_COUNT_COLUMN
from tripstrata.operators.outliers import RANK_ERROR, Fences
from tripstrata.plans.merging import merge_into_partitions
from tripstrata.plans.together import run_concurrently
from tripstrata.plans.trip_tables import TripTables
from tripstrata.sources import files
from tripstrata.sources.scratch import staged
from tripstrata.sources.snapshots import Load
from tripstrata.trips.fares import compute_fare_fences, filter_fare_outliers
from tripstrata.trips.marts import (
    add_totals,
    compute_totals_delta,
    compute_mart_totals,
    format_mart,
)
from tripstrata.trips.zones import read_zone_lookup

logger = logging.getLogger(__name__)

# The totals table records two markers per clean table change: one before the write, one once the totals include it.
_BEGUN = "change of the clean table begun"
_COUNTED = "change of the clean table counted"


class OutlierReport(NamedTuple):
    """The outlier fences used and the number of trips outside them."""

    fences: Fences
    outlier_rows: int


def _read_landed_zones(tables: TripTables) -> DataFrame | None:
    lookup_exists = files.exists(tables.spark, tables.zones_landing)
    return (
        read_zone_lookup(tables.spark, tables.zones_landing) if lookup_exists else None
    )


def publish_marts(tables: TripTables, zones_df: DataFrame | None = None) -> None:
    """Overwrite the three marts from the saved totals. Zone names come from `zones_df`, or else the landed lookup."""
    totals_df, zones_df = tables.totals.read(), (
        _read_landed_zones(tables) if zones_df is None else zones_df
    )
    write_tasks = [
        partial(table.overwrite, format_mart(totals_df, mart, zones_df))
        for mart, table in tables.marts.items()
    ]
    run_concurrently(tables.spark, *write_tasks)


def mark_totals_stale(tables: TripTables) -> Load | None:
    """Mark the totals as stale, if they exist, and return the load that clears the marker when applied."""
    if not tables.totals.exists():
        return None
    version = tables.totals.version()
    tables.totals.replace_partitions(tables.totals.read(), set(), Load(_BEGUN, version))
    return Load(_COUNTED, version)


def totals_are_current(tables: TripTables) -> bool:
    """Return whether the totals exist and include every change started on the clean table."""
    applied_loads = tables.totals.applied()
    return tables.totals.exists() and applied_loads.get(_BEGUN) == applied_loads.get(
        _COUNTED
    )


@contextmanager
def marts_following(
    tables: TripTables, removed_df: DataFrame, added_df: DataFrame
) -> Iterator[None]:
    """Incrementally update any existing marts from the clean trips that the `with` block removes and adds.

    If an earlier change failed partway, the state of the totals is unknown, so they are fully recomputed.
    """
    if not any(table.exists() for table in (tables.totals, *tables.marts.values())):
        yield
        return
    if totals_are_current(tables):
        with staged(compute_totals_delta(removed_df, added_df)) as delta_df:
            completion_load = mark_totals_stale(tables)
            yield
            merge_into_partitions(tables.totals, delta_df, add_totals, completion_load)
    else:
        yield
        tables.totals.overwrite(compute_mart_totals(tables.clean.read()))
    publish_marts(tables)


def publish_outliers(
    tables: TripTables, clean_df: DataFrame, fences: Fences
) -> OutlierReport:
    """Overwrite the outlier table with the full clean records outside the fences, saving the fences as metadata."""
    tables.outliers.overwrite(
        filter_fare_outliers(clean_df, fences).drop(COPY_COUNT_COLUMN),
        notes=asdict(fences),
    )
    report = OutlierReport(fences, tables.outliers.read().count())
    logger.info(
        "gold: %d outliers among %d trips; quartiles %s and %s, fences %s and %s",
        report.outlier_rows,
        fences.value_count,
        fences.q1,
        fences.q3,
        fences.lower_bound,
        fences.upper_bound,
    )
    return report


def read_saved_fences(tables: TripTables) -> Fences:
    """Return the fences used to build the saved outlier table."""
    return Fences(**tables.outliers.notes())


def refresh_outliers(
    tables: TripTables, rank_error: float = RANK_ERROR
) -> OutlierReport:
    """Recompute the fences over all saved clean trips and overwrite the outlier table."""
    clean_df = tables.clean.read()
    return publish_outliers(tables, clean_df, compute_fare_fences(clean_df, rank_error))


def build_gold(tables: TripTables, rank_error: float = RANK_ERROR) -> OutlierReport:
    """Rebuild the four gold tables and the mart totals from the saved clean table and the landed zone lookup.

    The clean table is scanned three times and never shuffled: four columns for all the marts, one
    column for the quartiles, and full rows with predicate pushdown for the outliers.
    """

    def build_marts() -> None:
        zones_df, _ = run_concurrently(
            tables.spark,
            lambda: read_zone_lookup(tables.spark, tables.zones_landing),
            lambda: tables.totals.overwrite(compute_mart_totals(tables.clean.read())),
        )
        publish_marts(tables, zones_df)

    tables.clean.register()
    return run_concurrently(
        tables.spark, build_marts, partial(refresh_outliers, tables, rank_error)
    )[-1]
