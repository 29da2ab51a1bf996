"""Arrival predictions per stop and delay metrics per route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.times import hour_start

# Each stop of a run receives many predictions. Only the last one by PREDICTION_ORDER is used.
STOP_KEY = ("run_id", "stop_sequence")
PREDICTION_ORDER = ("reported_at", "message_id", "list_position")


def explode_predictions(messages: DataFrame) -> DataFrame:
    """Return one row per prediction that has a run ID, a stop sequence and a report timestamp."""
    valid_messages = messages.filter("run_id IS NOT NULL AND reported_at IS NOT NULL")
    stops = F.posexplode("stop_time_updates").alias("list_position", "stop")
    exploded = valid_messages.select(
        "message_id", "reported_at", "run_id", "route_id", stops
    )
    return (
        exploded.select("*", "stop.*").drop("stop").filter("stop_sequence IS NOT NULL")
    )


def route_delays(last_predictions: DataFrame) -> DataFrame:
    """Compute the stop count and the mean and maximum delay per arrival hour and route.

    Stops without a predicted arrival time or delay are excluded.
    """
    return (
        last_predictions.filter(
            "arrival_time IS NOT NULL AND delay_seconds IS NOT NULL"
        )
        .groupBy(hour_start("arrival_time").alias("window_start"), "route_id")
        .agg(
            F.count("*").alias("stops"),
            F.avg("delay_seconds").alias("avg_delay"),
            F.max("delay_seconds").alias("max_delay"),
        )
    )
