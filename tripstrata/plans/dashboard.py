"""Dashboard data for three charts and three outlier metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripstrata.operators.frames import union_by_name
from tripstrata.plans.gold import read_saved_fences
from tripstrata.plans.trip_tables import TripTables
from tripstrata.trips.fares import summarize_outliers
from tripstrata.trips.marts import BY_DISTANCE, BY_HOUR, BY_ZONE, get_busiest_zones


def build_dashboard_panels(tables: TripTables, num_top_zones: int = 10) -> DataFrame:
    """Return all panels as one DataFrame keyed by `panel` and `x`, reading only the saved gold tables."""
    zones_df = get_busiest_zones(tables.marts[BY_ZONE].read(), num_top_zones)
    hours_df = tables.marts[BY_HOUR].read()
    distances_df = tables.marts[BY_DISTANCE].read()
    outlier_summary_df = summarize_outliers(
        tables.outliers.read(), read_saved_fences(tables)
    )
    return union_by_name(
        [
            zones_df.selectExpr(
                "'top_zones' AS panel",
                "pulocationid AS x",
                "zone",
                "borough",
                "total_trips",
            ),
            hours_df.selectExpr(
                "'hours' AS panel", "CAST(pickup_hour AS BIGINT) AS x", "total_trips"
            ),
            distances_df.selectExpr(
                "'distance' AS panel", "distance_bucket AS x", "avg_fare"
            ),
            outlier_summary_df.selectExpr(
                "'outliers' AS panel",
                "q1",
                "q3",
                "outlier_trips",
                "avg_fare AS outlier_avg_fare",
                "revenue AS outlier_revenue",
            ),
        ]
    )
