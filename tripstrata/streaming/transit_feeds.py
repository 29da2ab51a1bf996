"""Bronze, silver and gold pipelines for the three decoded transit feeds.

A later message can supersede an earlier one: a prediction is revised, an alert drops a route, or a
stored report turns out to be a duplicate. Silver therefore holds the current state, and gold is
recomputed for the partitions each micro-batch changes. Results are independent of micro-batch boundaries.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripstrata.functions.times import hour_start
from tripstrata.operators.dedup import get_new_rows
from tripstrata.operators.frames import union_by_name
from tripstrata.plans.merging import (
    merge_into_partitions,
    merge_updates,
    refresh_derived,
)
from tripstrata.plans.together import run_concurrently
from tripstrata.sources.lakehouse import Lakehouse
from tripstrata.sources.landing import LINEAGE_COLUMNS, add_lineage
from tripstrata.sources.layout import Layout
from tripstrata.sources.snapshots import Load, SnapshotTable
from tripstrata.sources.tables import BatchTable
from tripstrata.streaming.runner import StreamJob, read_landing_stream
from tripstrata.transit import alerts, arrivals, positions

_BY_HOUR = Layout(("event_date", "event_hour"), rebalance=True)
_BY_DATE = Layout(("event_date",))

Step = Callable[[DataFrame, Load], object]


def _with_hour_partitions(df: DataFrame, timestamp: Column) -> DataFrame:
    """Add the UTC date and hour of `timestamp` as partition columns."""
    epoch_hours = F.floor(F.unix_seconds(timestamp) / 3600)
    event_date = F.date_from_unix_date(F.floor(epoch_hours / 24).cast("int"))
    return df.withColumns(
        {
            "event_date": event_date,
            "event_hour": F.pmod(epoch_hours, F.lit(24)).cast("int"),
        }
    )


def _make_hourly_aggregator(
    aggregate: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame], DataFrame]:
    return lambda df: _with_hour_partitions(aggregate(df), F.col("window_start"))


def without_partitioning(table: SnapshotTable | BatchTable) -> DataFrame:
    """Read a transit table without its partition columns."""
    return table.read().drop(*table.layout.columns)


class Feed(ABC):
    """Base class for a feed's tables and the steps that update them from each micro-batch."""

    source: str

    def __init__(self, lake: Lakehouse):
        self.lake = lake
        self.raw = lake.batch_table("bronze", f"{self.source}_raw")

    @abstractmethod
    def tables(self) -> list[SnapshotTable | BatchTable]:
        """Return all of the feed's tables, from bronze to gold."""

    @abstractmethod
    def keep_everything(self, messages: DataFrame, load: Load) -> None:
        """Update all silver and gold tables."""

    def job(
        self, step: Step, read_result: Callable[[], DataFrame], keep_raw: bool = False
    ) -> StreamJob:
        """Build a job that runs `step` on each micro-batch. With `keep_raw`, messages are written to bronze first."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            messages = (
                self.raw.append_batch(batch_df, batch_id).drop(*LINEAGE_COLUMNS)
                if keep_raw
                else batch_df
            )
            step(messages, Load(self.source, batch_id))

        stream = read_landing_stream(self.lake, self.source)
        if keep_raw:
            stream = add_lineage(stream, self.source)
        return StreamJob(
            stream, process_batch, self.lake.progress(self.source), read_result
        )

    def full_job(self) -> StreamJob:
        """Build a job that updates all three layers. Its result is the row count of each table."""
        return self.job(self.keep_everything, self.sizes, keep_raw=True)

    def sizes(self) -> DataFrame:
        """Return one row per table with `feed`, `layer`, `table_name` and `row_count`."""
        count_dfs = []
        for table in self.tables():
            layer, name = table.name.removeprefix(f"{self.lake.name}_").split(".")
            labels = {"feed": self.source, "layer": layer, "table_name": name}
            columns = [F.lit(value).alias(label) for label, value in labels.items()]
            count_dfs.append(
                table.read().agg(*columns, F.count("*").alias("row_count"))
            )
        return union_by_name(count_dfs)


class PositionFeed(Feed):
    """Vehicle positions. A valid report is at most 30 minutes old, so a micro-batch touches only recent partitions."""

    source = "vehicle_positions"

    def __init__(self, lake: Lakehouse):
        super().__init__(lake)
        self.clean = lake.snapshot_table("silver", "positions_clean", _BY_HOUR)
        self.quarantine = lake.batch_table("silver", "positions_quarantine", _BY_DATE)
        self.route_activity = lake.snapshot_table("gold", "route_activity", _BY_HOUR)
        self.area_density = lake.snapshot_table("gold", "area_density", _BY_HOUR)
        self.latest = lake.snapshot_table("gold", "latest_positions")

    def tables(self) -> list[SnapshotTable | BatchTable]:
        return [
            self.raw,
            self.clean,
            self.quarantine,
            self.route_activity,
            self.area_density,
            self.latest,
        ]

    def keep_everything(self, messages: DataFrame, load: Load) -> None:
        self.keep_silver(messages, load)
        gold_steps = [
            self.keep_route_activity,
            self.keep_area_density,
            self.keep_latest,
        ]
        run_concurrently(
            self.lake.spark, *[partial(step, messages, load) for step in gold_steps]
        )

    def keep_silver(self, messages: DataFrame, load: Load) -> None:
        """Write each message exactly once, to either the clean table or the quarantine table."""
        valid_df = self._sound(messages)
        self.clean.create_if_missing(valid_df.schema)
        if self.clean.has_applied(load):
            return
        # Write to quarantine first: an existing report superseded by a lower message id can only be
        # detected while it is still in the clean table.
        candidates_df = (
            self.clean.read_partitions(_BY_HOUR.partitions_of(valid_df))
            .unionByName(valid_df)
            .drop(*_BY_HOUR.columns)
        )
        rejected_df = positions.rejected_reports(messages)
        quarantine_df = union_by_name(
            [rejected_df, positions.duplicate_reports(candidates_df)]
        )
        received_date = F.to_date("received_at").alias("event_date")
        existing_df = self.quarantine.saved_before(
            load.number, like=messages.select(received_date)
        )
        self.quarantine.append_batch(
            get_new_rows(quarantine_df.select("*", received_date), existing_df),
            load.number,
        )
        self._keep_clean(messages, load)

    def keep_route_activity(self, messages: DataFrame, load: Load) -> None:
        """Update report counts, vehicle counts and mean speed per hour and route."""
        self._keep_clean(messages, load)
        refresh_derived(
            self.route_activity,
            self.clean,
            _make_hourly_aggregator(positions.route_activity),
        )

    def keep_area_density(self, messages: DataFrame, load: Load) -> None:
        """Update report and vehicle counts per hour and grid cell."""
        self._keep_clean(messages, load)
        refresh_derived(
            self.area_density,
            self.clean,
            _make_hourly_aggregator(positions.area_density),
        )

    def keep_latest(self, messages: DataFrame, load: Load) -> None:
        """Upsert each vehicle's latest position. The table grows with the fleet size, not with the history."""
        merge_into_partitions(
            self.latest,
            positions.valid_reports(messages),
            positions.latest_positions,
            load,
        )

    def _keep_clean(self, messages: DataFrame, load: Load) -> None:
        merge_into_partitions(
            self.clean, self._sound(messages), positions.clean_reports, load
        )

    @staticmethod
    def _sound(messages: DataFrame) -> DataFrame:
        return _with_hour_partitions(
            positions.valid_reports(messages), hour_start("reported_at")
        )


class ArrivalFeed(Feed):
    """Arrival predictions. A newer prediction replaces the older one, even if its hour or route has changed."""

    source = "arrival_updates"

    def __init__(self, lake: Lakehouse):
        super().__init__(lake)
        sorted_layout = replace(_BY_HOUR, sort_by=arrivals.STOP_KEY)
        self.last_predictions = lake.snapshot_table(
            "silver", "last_predictions", sorted_layout
        )
        self.route_delays = lake.snapshot_table("gold", "route_delays", _BY_HOUR)

    def tables(self) -> list[SnapshotTable | BatchTable]:
        return [self.raw, self.last_predictions, self.route_delays]

    def keep_everything(self, messages: DataFrame, load: Load) -> None:
        # Partition stops with no arrival time by report time. A single null partition would grow without bound.
        hour = F.coalesce(hour_start("arrival_time"), hour_start("reported_at"))
        predictions = _with_hour_partitions(
            arrivals.explode_predictions(messages), hour
        )
        merge_updates(
            self.last_predictions,
            predictions,
            arrivals.STOP_KEY,
            arrivals.PREDICTION_ORDER,
            load,
        )
        refresh_derived(
            self.route_delays,
            self.last_predictions,
            _make_hourly_aggregator(arrivals.route_delays),
        )


class AlertFeed(Feed):
    """Service alerts. A newer version replaces the older one, including its list of routes."""

    source = "service_alerts"

    def __init__(self, lake: Lakehouse):
        super().__init__(lake)
        self.current = lake.snapshot_table(
            "silver", "current_alerts", replace(_BY_DATE, sort_by=alerts.ALERT_KEY)
        )
        self.by_route = lake.snapshot_table("gold", "alerts_by_route", _BY_DATE)

    def tables(self) -> list[SnapshotTable | BatchTable]:
        return [self.raw, self.current, self.by_route]

    def keep_everything(self, messages: DataFrame, load: Load) -> None:
        partition_cols = {"event_date": F.to_date("reported_at")}
        versions = alerts.filter_valid_alerts(messages).withColumns(partition_cols)
        merge_updates(
            self.current, versions, alerts.ALERT_KEY, alerts.VERSION_ORDER, load
        )
        refresh_derived(
            self.by_route,
            self.current,
            lambda df: alerts.explode_alert_routes(df).withColumns(partition_cols),
        )


class TransitMedallion:
    """A restartable bronze-to-gold job for all three feeds, with one streaming query per feed."""

    def __init__(self, lake: Lakehouse):
        self._spark = lake.spark
        self.feeds = [PositionFeed(lake), ArrivalFeed(lake), AlertFeed(lake)]
        self._jobs = [feed.full_job() for feed in self.feeds]

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        """Resume each feed from its checkpoint."""
        return [job.start(every) for job in self._jobs]

    def drain(self) -> None:
        """Process all available files, then stop. A failure in one feed does not block the others."""
        run_concurrently(self._spark, *[job.drain for job in self._jobs])

    def result(self) -> DataFrame:
        """Return the row count of each table, by feed and layer."""
        return union_by_name(job.result() for job in self._jobs)
