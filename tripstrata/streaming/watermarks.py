"""Stateful streaming operators that use a watermark to bound their state.

Deduplication uses an aggregation rather than `dropDuplicates`, which would send every duplicate of
a hot row to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.quoting import quote_identifiers, quote_identifier
from tripstrata.functions.times import as_utc, hour_start

# State grows with the number of rows within the watermark delay and may not fit in an executor's heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_EVENT_TIME = "_event_time"


def with_event_time_watermark(
    stream: DataFrame, time_column: str, delay: str
) -> DataFrame:
    """Derive an event-time column from a wall-clock column and apply a watermark of `delay`."""
    # The initial watermark is the Unix epoch. Without clamping, even the first micro-batch would drop
    # rows from a clock that was reset.
    event_time = F.greatest(as_utc(time_column), F.timestamp_seconds(F.lit(1)))
    return stream.withColumn(_EVENT_TIME, event_time).withWatermark(_EVENT_TIME, delay)


def deduplicate_stream(
    stream: DataFrame, time_column: str, delay: str, ignore: Sequence[str] = ()
) -> DataFrame:
    """Emit each record once, in the first micro-batch that contains it. Requires update output mode.

    Rows that are `delay` or more behind earlier micro-batches are dropped, and state that old is
    evicted. Columns in `ignore` are excluded from the comparison and keep their minimum value.
    """
    dedup_columns = quote_identifiers(
        name for name in stream.columns if name not in ignore
    )
    aggregated = (
        with_event_time_watermark(
            stream.withColumn("_batch_time", F.current_timestamp()), time_column, delay
        )
        .groupBy(*dedup_columns, _EVENT_TIME)
        .agg(
            F.expr("min(_batch_time) = max(_batch_time) AS _first"),
            *[F.min(quote_identifier(name)).alias(name) for name in ignore],
        )
    )
    return aggregated.filter("_first").selectExpr(*quote_identifiers(stream.columns))


def aggregate_closed_hourly_windows(
    stream: DataFrame, time_column: str, delay: str, measures: Sequence[Column]
) -> DataFrame:
    """Aggregate distinct rows by hourly window, emitting `window_start` and `measures` once it closes.

    A window closes when event time advances `delay` past its end. State is evicted by window rather
    than by row timestamp, so late rows are counted for exactly as long as their window is open.
    """
    deduplicated = (
        with_event_time_watermark(stream, time_column, delay)
        .groupBy(*quote_identifiers(stream.columns), F.window(_EVENT_TIME, "1 hour"))
        .agg(F.count("*").alias("_copies"))
    )
    return (
        deduplicated.groupBy("window", hour_start(time_column).alias("window_start"))
        .agg(*measures)
        .drop("window")
    )
