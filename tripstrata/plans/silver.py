"""Silver layer: split raw trips into a clean table and a quarantine table."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.operators.accounting import count_rejection_reasons
from tripstrata.operators.frames import union_by_name
from tripstrata.operators.joins import broadcast_if_small
from tripstrata.operators.rules import Rule
from tripstrata.plans.amendments import apply_amendments
from tripstrata.plans.gold import mark_totals_stale
from tripstrata.plans.together import run_concurrently
from tripstrata.plans.trip_tables import TripTables
from tripstrata.session import scale_shuffle_partitions
from tripstrata.sources.files import Journal
from tripstrata.sources.landing import LINEAGE_COLUMNS
from tripstrata.sources.scratch import folder_until_done, stage
from tripstrata.trips.cleaning import (
    CLEANING_RULES,
    SilverRows,
    split_clean_trips_by_shuffle,
    split_trips,
    with_trip_times,
)

logger = logging.getLogger(__name__)

# Minimum rows per source file and pickup date to justify a separate output file.
_RUN_ROWS = 10_000
_RUN = ["_source_file", "pickup_date"]


@dataclass(frozen=True)
class SilverReport:
    """Row counts from cleaning. Dropped duplicates and rows failing only on nulls are neither clean nor rejected."""

    raw_rows: int
    clean_rows: int
    rejected_by_reason: dict[str, int]

    @property
    def rejected_rows(self) -> int:
        """The number of quarantined rows."""
        return sum(self.rejected_by_reason.values())

    @property
    def retained_pct(self) -> float | None:
        """The percentage of raw rows that are clean, rounded to two decimal places."""
        return (
            round(100 * self.clean_rows / self.raw_rows, 2) if self.raw_rows else None
        )


def _get_rewrite_journal(tables: TripTables) -> Journal:
    """Return the rewrite journal. Its last entry points to a pending rewrite's staged data, or is empty."""
    return Journal(tables.spark, tables.lake.progress("silver_rewrite"))


def split_trips_for_write(
    raw_df: DataFrame,
    rules: Sequence[Rule] = CLEANING_RULES,
    ignore: Collection[str] = LINEAGE_COLUMNS,
) -> tuple[SilverRows, list[DataFrame]]:
    """Split large inputs like `split_trips`, separately returning clean trips already clustered by date.

    Clustered trips can be written without a shuffle. There are none if the source files are not
    time-ordered or the rows have no `_source_file`.
    """
    silver_rows = split_trips(raw_df, rules, ignore)
    row_count = raw_df.count()
    scale_shuffle_partitions(raw_df.sparkSession, row_count)
    if row_count < _RUN_ROWS:
        return silver_rows, []
    unique_df, deduplicated_df = split_clean_trips_by_shuffle(raw_df, rules, ignore)
    if "_source_file" not in raw_df.columns:
        return silver_rows._replace(clean=unique_df.union(deduplicated_df)), []
    # Exclude corrections: selecting the latest update per trip loses their source file order.
    ordered_df = (
        raw_df.filter("update_id IS NULL") if "update_id" in raw_df.columns else raw_df
    )
    large_groups_df = (
        with_trip_times(ordered_df)
        .groupBy(*_RUN)
        .count()
        .filter(F.col("count") >= _RUN_ROWS)
    )
    large_groups_df = broadcast_if_small(stage(large_groups_df.select(*_RUN)))
    clustered_df, unclustered_df = (
        unique_df.join(large_groups_df, _RUN, how).to(unique_df.schema)
        for how in ("left_semi", "left_anti")
    )
    return silver_rows._replace(clean=unclustered_df.union(deduplicated_df)), [
        clustered_df
    ]


def write_silver(
    tables: TripTables,
    raw_df: DataFrame,
    rules: Sequence[Rule] = CLEANING_RULES,
    ignore: Collection[str] = LINEAGE_COLUMNS,
) -> None:
    """Apply the bronze amendments and cleaning rules to the raw trips, and overwrite the silver tables."""
    silver_rows, clustered_dfs = split_trips_for_write(
        apply_amendments(tables, raw_df), rules, ignore
    )
    mark_totals_stale(tables)
    if _get_rewrite_journal(tables).last():
        _get_rewrite_journal(tables).append({})
    run_concurrently(
        tables.spark,
        partial(
            tables.clean.prearranged().overwrite,
            union_by_name(
                [*clustered_dfs, tables.clean.layout.arrange(silver_rows.clean)]
            ),
        ),
        partial(tables.rejected.overwrite, silver_rows.rejected),
        partial(tables.set_aside.overwrite, silver_rows.set_aside),
    )


def rewrite_silver(
    tables: TripTables, silver_rows: SilverRows, partitions: Collection[str]
) -> None:
    """Overwrite the given clean partitions and the other two silver tables with rows derived from those tables.

    The rows are staged first and retained until all three writes succeed, so a failure causes no data loss.
    """
    journal = _get_rewrite_journal(tables)
    with folder_until_done(tables.spark, journal.folder) as staging_dir:
        write_tasks = [
            partial(df.write.parquet, f"{staging_dir}/{name}")
            for name, df in silver_rows._asdict().items()
        ]
        run_concurrently(tables.spark, *write_tasks)
        journal.append({"folder": staging_dir, "dates": sorted(partitions)})
        finish_rewrite(tables)


def finish_rewrite(tables: TripTables) -> None:
    """Complete any pending rewrite using the rows staged by `rewrite_silver`."""
    journal = _get_rewrite_journal(tables)
    if pending := journal.last():
        silver_rows = SilverRows(
            *[
                tables.spark.read.parquet(f"{pending['folder']}/{name}")
                for name in SilverRows._fields
            ]
        )
        run_concurrently(
            tables.spark,
            partial(
                tables.clean.replace_partitions, silver_rows.clean, pending["dates"]
            ),
            partial(tables.rejected.overwrite, silver_rows.rejected),
            partial(tables.set_aside.overwrite, silver_rows.set_aside),
        )
        journal.append({})


def build_silver(
    tables: TripTables,
    raw_df: DataFrame,
    rules: Sequence[Rule] = CLEANING_RULES,
    ignore: Collection[str] = LINEAGE_COLUMNS,
) -> SilverReport:
    """Run `write_silver` and return a report. Output counts come from the written tables to avoid cleaning twice."""
    write_silver(tables, raw_df, rules, ignore)
    counts = run_concurrently(
        tables.spark,
        raw_df.count,
        lambda: tables.clean.read().count(),
        lambda: dict(count_rejection_reasons(tables.rejected.read()).collect()),
    )
    report = SilverReport(*counts)
    logger.info(
        "silver: %d raw, %d clean and %d rejected rows, %s%% retained; rejected by reason: %s",
        report.raw_rows,
        report.clean_rows,
        report.rejected_rows,
        report.retained_pct,
        report.rejected_by_reason,
    )
    return report


def read_date_range(tables: TripTables, start_date: date, end_date: date) -> DataFrame:
    """Read clean trips in an inclusive pickup date range, pruning all other partitions."""
    return tables.clean.read().filter(
        F.col("pickup_date").between(start_date, end_date)
    )
