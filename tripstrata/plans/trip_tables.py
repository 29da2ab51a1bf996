"""Definitions of the seven core trip tables and their landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripstrata.sources.lakehouse import Lakehouse
from tripstrata.sources.layout import Layout
from tripstrata.trips.marts import MART_KEYS, union_marts

BY_FILE_MONTH = Layout(("file_month",))
BY_PICKUP_DATE = Layout(("pickup_date",), rebalance=True)
_BY_DELIVERY = Layout(("batch_no",), sort_by=("trip_id",))
# Partitioning by month lets a micro-batch check for duplicates without scanning other months.
BY_MONTH_AND_PICKUP_DATE = Layout(("file_month", "pickup_date"), rebalance=True)


class TripTables:
    """Handles to the trip tables in a lakehouse.

    Raw and rejected rows are partitioned by file month, the unit of reloading. Clean rows are
    partitioned by pickup date, which reports filter on. Set `streamed` for a lakehouse
    created by a streaming job.

    Four auxiliary tables support incremental changes to the seven core tables: trip `updates` and
    `withdrawals`, the `set_aside` rows from cleaning, and the unrounded mart `totals`.
    """

    def __init__(self, lake: Lakehouse, streamed: bool = False):
        table_factory = lake.batch_table if streamed else lake.table
        self.lake = lake
        self.spark = lake.spark
        self.trips_landing = lake.landing("trips")
        self.zones_landing = lake.landing("zones")
        self.raw = table_factory("bronze", "trips_raw", BY_FILE_MONTH)
        self.clean = table_factory(
            "silver",
            "trips_clean",
            BY_MONTH_AND_PICKUP_DATE if streamed else BY_PICKUP_DATE,
        )
        self.rejected = table_factory("silver", "trips_rejected", BY_FILE_MONTH)
        self.marts = {mart: lake.table("gold", mart) for mart in MART_KEYS}
        self.outliers = lake.table("gold", "outliers")
        self.updates = lake.snapshot_table("bronze", "trip_updates", _BY_DELIVERY)
        self.withdrawals = lake.snapshot_table("bronze", "trip_deletes", _BY_DELIVERY)
        self.set_aside = lake.table("silver", "trips_set_aside", BY_FILE_MONTH)
        self.totals = lake.snapshot_table("gold", "mart_totals")
        self.silver = (self.clean, self.rejected, self.set_aside)

    def read_all(self) -> dict[str, DataFrame]:
        """Read the core tables that exist, keyed by unqualified table name."""
        tables = [
            self.raw,
            self.clean,
            self.rejected,
            *self.marts.values(),
            self.outliers,
        ]
        dfs_by_name = {
            table.name.rpartition(".")[2]: table.read()
            for table in tables
            if table.exists()
        }
        if not dfs_by_name:
            raise FileNotFoundError(
                f"no trip table has been written to {self.lake.root}"
            )
        return dfs_by_name

    def read_marts(self) -> DataFrame:
        """Read the three marts as a single DataFrame, keyed by `mart` and `group_key`."""
        return union_marts({mart: table.read() for mart, table in self.marts.items()})
