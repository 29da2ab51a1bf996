"""Streaming transit jobs that replay stored messages in arrival order, restarting between batches."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.operators.frames import union_by_name
from tripstrata.plans.together import run_concurrently
from tripstrata.sources.datasets import read_dataset
from tripstrata.sources.lakehouse import Lakehouse
from tripstrata.sources.snapshots import SnapshotTable
from tripstrata.streaming.backfill import Deliveries, backfill, bucket_by_received_at
from tripstrata.streaming.transit_feeds import (
    AlertFeed,
    ArrivalFeed,
    Feed,
    PositionFeed,
    Step,
    TransitMedallion,
    without_partitioning,
)
from tripstrata.transit.alerts import with_active_flag
from tripstrata.transit.lateness import summarise_feed_lateness

_DELIVERIES_PER_FEED = 3


def _build_feed_deliveries(feed: Feed, data_dir: str) -> Deliveries:
    messages_df = read_dataset(feed.lake.spark, data_dir, feed.source)
    return Deliveries(
        feed.lake,
        feed.source,
        messages_df,
        bucket_by_received_at(messages_df, _DELIVERIES_PER_FEED),
    )


def _kept(
    feed: Feed, step: Step, table: SnapshotTable, data_dir: str, keep_raw: bool = False
) -> DataFrame:
    job = feed.job(step, partial(without_partitioning, table), keep_raw)
    backfill(job, _build_feed_deliveries(feed, data_dir))
    return job.result()


def transit_medallion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all three feeds through bronze, silver and gold, and return the row count of each table."""
    job = TransitMedallion(Lakehouse.scratch(spark))
    feed_batches = run_concurrently(
        spark, *[partial(_build_feed_deliveries, feed, data_dir) for feed in job.feeds]
    )
    for _ in zip_longest(*feed_batches):
        job.drain()
    return job.result()


def transit_positions_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream positions through bronze and silver; return each message once, labeled 'clean' or by rejection reason."""
    feed = PositionFeed(Lakehouse.scratch(spark))
    clean_df = _kept(feed, feed.keep_silver, feed.clean, data_dir, keep_raw=True)
    messages_df = union_by_name(
        [clean_df.withColumn("status", F.lit("clean")), feed.quarantine.read()]
    )
    return messages_df.select(
        "message_id",
        "reported_at",
        "vehicle_id",
        "route_id",
        "latitude",
        "longitude",
        "status",
    )


def transit_route_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position report count, active vehicle count and average speed per route and hourly window."""
    feed = PositionFeed(Lakehouse.scratch(spark))
    return _kept(feed, feed.keep_route_activity, feed.route_activity, data_dir)


def transit_area_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position report count and approximate vehicle count per grid cell and hourly window."""
    feed = PositionFeed(Lakehouse.scratch(spark))
    return _kept(feed, feed.keep_area_density, feed.area_density, data_dir)


def transit_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's last known position."""
    feed = PositionFeed(Lakehouse.scratch(spark))
    latest_df = _kept(feed, feed.keep_latest, feed.latest, data_dir)
    return latest_df.select(
        "vehicle_id",
        "message_id",
        "reported_at",
        "route_id",
        "latitude",
        "longitude",
        "speed",
    )


def transit_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays per route and hourly window, using only the latest prediction for each stop."""
    feed = ArrivalFeed(Lakehouse.scratch(spark))
    return _kept(feed, feed.keep_everything, feed.route_delays, data_dir)


def transit_current_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 4, 2, 12)
) -> DataFrame:
    """Return the latest version of each alert per affected route, flagging whether it is active at `as_of`."""
    feed = AlertFeed(Lakehouse.scratch(spark))
    return with_active_flag(
        _kept(feed, feed.keep_everything, feed.by_route, data_dir), as_of
    )


def transit_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize message lateness per feed to help choose watermark delays."""
    sources = [feed.source for feed in (PositionFeed, ArrivalFeed, AlertFeed)]
    return summarise_feed_lateness(
        {source: read_dataset(spark, data_dir, source) for source in sources}
    )
