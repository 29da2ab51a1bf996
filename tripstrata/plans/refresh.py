"""Incrementally refresh gold tables from new or changed data, without rescanning history."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.numbers import sum_if
from tripstrata.operators.merge import listed
from tripstrata.operators.outliers import Fences
from tripstrata.plans.corrections import TRIP_KEY, get_latest_updates
from tripstrata.plans.gold import mark_totals_stale, publish_marts, publish_outliers
from tripstrata.plans.merging import merge_into_partitions
from tripstrata.plans.repairs import reload_month
from tripstrata.plans.trip_tables import TripTables
from tripstrata.sources.landing import delivery_folder, read_landed
from tripstrata.sources.scratch import staged
from tripstrata.sources.snapshots import Load
from tripstrata.trips.cleaning import clean_trips
from tripstrata.trips.fares import (
    FARE,
    count_trips_by_fare,
    compute_fare_fences_from_counts,
)
from tripstrata.trips.marts import add_totals, compute_totals_delta, compute_mart_totals


class IncrementalMarts:
    """Incrementally update the three marts via their unrounded totals. Raises if marts exist without totals.

    The totals track which loads have been applied, so replaying a load is idempotent. A replay still
    republishes the marts, which recovers from a failure between merging and publishing. To update
    the batch job's silver tables along with its marts, use `repairs`.
    """

    def __init__(self, tables: TripTables, zones: DataFrame | None = None):
        if not tables.totals.exists() and any(
            mart.exists() for mart in tables.marts.values()
        ):
            raise ValueError(
                f"the marts of {tables.lake.name} have no totals to add to; build gold again"
            )
        self.tables = tables
        self.zones = zones
        self._built_by_batch_job = tables.set_aside.exists()

    def add(self, clean_df: DataFrame, load: Load) -> bool:
        """Aggregate new clean trips into the marts. Returns whether the load was new."""
        return self._apply(compute_mart_totals(clean_df), load)

    def add_month(self, month: date | str) -> bool:
        """Clean and aggregate one landed month without reading the others. Returns whether the month was new.

        If the batch job built the marts, its raw table identifies the loaded months and also receives the new one.
        """
        if self._built_by_batch_job:
            if is_new := self.tables.raw.read_partitions(
                {f"file_month={month}"}
            ).isEmpty():
                reload_month(self.tables, date.fromisoformat(str(month)))
            return is_new
        landed_df = read_landed(
            self.tables.spark, delivery_folder(self.tables.trips_landing, month)
        )
        return self.add(clean_trips(landed_df), Load(f"month {month}"))

    def correct(self, trips_df: DataFrame, updates_df: DataFrame, load: Load) -> bool:
        """Subtract the updated trips' old values and add their new ones. Returns whether the load was new.

        `trips_df` is the pre-update snapshot that the marts reflect. Only its rows that match an
        update are cleaned and aggregated.
        """
        with staged(get_latest_updates(updates_df)) as latest_df:
            replaced_df = listed(latest_df.select(*TRIP_KEY)).chosen(trips_df)
            return self._apply(
                compute_totals_delta(clean_trips(replaced_df), clean_trips(latest_df)),
                load,
            )

    def _apply(self, delta_df: DataFrame, load: Load) -> bool:
        if self._built_by_batch_job:
            mark_totals_stale(self.tables)
        was_new = merge_into_partitions(self.tables.totals, delta_df, add_totals, load)
        publish_marts(self.tables, self.zones)
        return was_new


class MonthlyFences(NamedTuple):
    """Exact cumulative fences as of a month, with counts of outliers and of earlier trips that were reclassified."""

    month: date
    fences: Fences
    outlier_trips: int
    changed_trips: int


def recompute_fences_by_month(
    tables: TripTables, clean_df: DataFrame
) -> list[MonthlyFences]:
    """Compute cumulative fences for each month and publish the outlier table using the latest fences.

    New fares also shift the fences for earlier trips, so outliers cannot simply be appended. Trips are
    pre-aggregated once into counts per month and fare, which are reused for every month.
    """
    history: list[MonthlyFences] = []
    fences = Fences(0, None, None)
    with staged(count_trips_by_fare(clean_df, "file_month")) as counts_df:
        file_month = F.col("file_month")
        trip_count = F.col("trips")
        for (month,) in sorted(counts_df.select(file_month).distinct().collect()):
            cumulative_df = counts_df.filter(file_month <= month)
            previous_fences, fences = fences, compute_fare_fences_from_counts(
                cumulative_df
            )
            is_outlier = fences.exclude(FARE)
            is_reclassified = (file_month < month) & (
                is_outlier != previous_fences.exclude(FARE)
            )
            metrics = cumulative_df.agg(
                sum_if(is_outlier, trip_count), sum_if(is_reclassified, trip_count)
            ).first()
            history.append(MonthlyFences(month, fences, *metrics))
    publish_outliers(tables, clean_df, fences)
    return history
