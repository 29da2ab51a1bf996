"""Message lateness metrics, used to choose watermark delays for streaming windows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.numbers import sum_if
from tripstrata.functions.times import seconds_between
from tripstrata.operators.frames import aggregate_to_rows, union_by_name
from tripstrata.operators.quantiles import exact_quantiles_by, get_segment_quantiles
from tripstrata.sources.scratch import stage

LAG_QUANTILES = {"p50_lag": 0.5, "p95_lag": 0.95, "p99_lag": 0.99}
_EXPECTED_LAG_RANGE = (0.0, 12 * 3600.0)


def _compute_lags(messages: DataFrame) -> DataFrame:
    timestamped = messages.filter("reported_at IS NOT NULL")
    return timestamped.select(
        "message_id", seconds_between("reported_at", "received_at").alias("lag")
    ).distinct()


def summarise_feed_lateness(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute message counts and lag quantiles, in seconds, for each feed.

    Counts cover all messages, those with a negative lag (clock skew) and those over 30 minutes late.
    Duplicate messages are counted once, and messages without a report timestamp are excluded.
    """
    lags = union_by_name(
        _compute_lags(messages).withColumn("feed", F.lit(feed))
        for feed, messages in feeds.items()
    )
    counts = stage(lags.groupBy("feed", "lag").count())
    quantiles = exact_quantiles_by(
        counts,
        "lag",
        list(LAG_QUANTILES.values()),
        ["feed"],
        "count",
        _EXPECTED_LAG_RANGE,
    )
    conditions = {
        "messages": F.lit(True),
        "ahead": F.col("lag") < 0,
        "over_30_minutes": F.col("lag") > 1800,
    }
    feed_aggregates = (
        {
            "feed": F.lit(feed),
            **{
                name: sum_if((F.col("feed") == feed) & condition, F.col("count"))
                for name, condition in conditions.items()
            },
            **{
                name: get_segment_quantiles("feed", feed)[index].cast("bigint")
                for index, name in enumerate(LAG_QUANTILES)
            },
        }
        for feed in feeds
    )
    return aggregate_to_rows(union_by_name([counts, quantiles]), feed_aggregates)
