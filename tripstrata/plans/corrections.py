"""Upsert new and corrected trips, audit the changes and roll them back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.operators.dedup import get_latest_per_key
from tripstrata.operators.merge import compare_rows, listed
from tripstrata.plans.merging import merge_updates
from tripstrata.sources.lakehouse import Lakehouse
from tripstrata.sources.layout import KeyRanges, Layout
from tripstrata.sources.scratch import stage
from tripstrata.sources.snapshots import Load, SnapshotTable

# Each update is a full trip record. The latest one by UPDATE_ORDER takes precedence.
TRIP_KEY = ("trip_id",)
UPDATE_ORDER = ("updated_at", "update_id")

_BY_MONTH_AND_ID = Layout(
    ("file_month",), sort_by=TRIP_KEY, ranges=KeyRanges(*TRIP_KEY)
)


def get_current_trips_table(lakehouse: Lakehouse) -> SnapshotTable:
    """Return the versioned table of unvalidated trips that corrections are merged into."""
    return lakehouse.snapshot_table("bronze", "trips", _BY_MONTH_AND_ID)


def get_latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return the latest record for each updated trip, without the update metadata columns."""
    return get_latest_per_key(updates_df, TRIP_KEY, UPDATE_ORDER).drop(
        *UPDATE_ORDER, "batch_no"
    )


def merge_trip_updates(
    table: SnapshotTable, updates_df: DataFrame, load: Load | None = None
) -> None:
    """Upsert updates without validation, creating a table version with only the latest row for each updated trip."""
    merge_updates(table, updates_df, TRIP_KEY, UPDATE_ORDER, load)


def roll_back(table: SnapshotTable, version: int) -> None:
    """Roll back `version` by restoring the previous version. Retrying is a no-op.

    Raises `ValueError` if the table has changed since `version`, as those later changes would also be lost.
    """
    if not 2 <= version <= table.version():
        raise ValueError(f"{table.name} has no version {version} with an earlier one")
    if table.version() == version:
        table.restore(version - 1)
    elif table.changed_since(version - 1):
        raise ValueError(f"{table.name} has been changed since version {version}")


def changed_trips(
    before_df: DataFrame, after_df: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Return one row per trip 'inserted', 'updated' or 'deleted' between two versions, with old and new fares.

    An update identical to a trip's only row does not count as a change. Pass `among`, such as a merge's
    updates, to restrict the comparison to its trip IDs and avoid shuffling both versions in full.
    """
    if among is not None:
        before_df, after_df = map(
            listed(stage(among.select(*TRIP_KEY).distinct())).chosen,
            (before_df, after_df),
        )
    comparison_df = (
        compare_rows(before_df, after_df)
        .groupBy(*TRIP_KEY)
        .agg(
            F.expr("bool_or(rows_before <> rows_after) AS differs"),
            F.expr("max(fare_amount) FILTER (WHERE rows_before > 0) AS fare_before"),
            F.expr("max(fare_amount) FILTER (WHERE rows_after > 0) AS fare_after"),
            F.expr("sum(rows_before) AS rows_before"),
            F.expr("sum(rows_after) AS rows_after"),
        )
    )
    change_type_expr = "CASE WHEN rows_before = 0 THEN 'inserted' WHEN rows_after = 0 THEN 'deleted' ELSE 'updated' END"
    changed_df = comparison_df.filter("differs")
    return changed_df.selectExpr(
        *TRIP_KEY,
        f"{change_type_expr} AS change",
        "rows_before",
        "fare_before",
        "fare_after",
    )
