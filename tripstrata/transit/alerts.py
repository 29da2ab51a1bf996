"""Service alerts: versioning, affected routes and active periods."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# An alert's current version is the last one by VERSION_ORDER.
ALERT_KEY = ("alert_id",)
VERSION_ORDER = ("reported_at", "message_id")


def filter_valid_alerts(messages: DataFrame) -> DataFrame:
    """Return the messages that have both an alert ID and a report timestamp."""
    return messages.filter("alert_id IS NOT NULL AND reported_at IS NOT NULL")


def explode_alert_routes(alerts: DataFrame) -> DataFrame:
    """Return one row per alert and distinct route. An alert without routes gets one row with a null route."""
    return alerts.select(
        "alert_id",
        F.explode_outer(F.array_distinct(F.array_compact("route_ids"))).alias(
            "route_id"
        ),
        "reported_at",
        "effect",
        "header_text",
        "description_text",
        "active_periods",
    )


def with_active_flag(alerts: DataFrame, as_of: datetime) -> DataFrame:
    """Replace `active_periods` with an `active` flag: whether any period contains the wall-clock time `as_of`.

    Periods include their start and exclude their end. A null bound is open-ended, and an alert
    without periods is always active.
    """
    as_of_sql = f"TIMESTAMP_NTZ'{as_of.isoformat(' ')}'"
    periods = "array_compact(active_periods)"
    in_period = f"(period.start_at <= {as_of_sql}) IS NOT FALSE AND (period.end_at > {as_of_sql}) IS NOT FALSE"
    is_active = F.expr(
        f"coalesce(array_size({periods}), 0) = 0 OR exists({periods}, period -> {in_period})"
    )
    return alerts.withColumn("active", is_active).drop("active_periods")
