"""Expressions that interpret `timestamp_ntz` columns as UTC, regardless of the session time zone.

A plain cast uses the session time zone, so the duration of a trip spanning a daylight saving
transition could differ by an hour between clusters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstrata.functions.quoting import quote_identifier

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _utc_timestamp_sql(col_name: str) -> str:
    return f"timestamp_micros(({quote_identifier(col_name)} - {_EPOCH}) div INTERVAL 1 MICROSECOND)"


def _epoch_seconds_sql(col_name: str) -> str:
    # unix_timestamp is several times cheaper, but it rounds fractional seconds up before 1970.
    return f"if({quote_identifier(col_name)} >= {_EPOCH}, unix_timestamp({quote_identifier(col_name)}), unix_seconds({_utc_timestamp_sql(col_name)}))"


def as_utc(col_name: str) -> Column:
    """Interpret a `timestamp_ntz` column as a UTC timestamp, preserving fractional seconds."""
    return F.expr(_utc_timestamp_sql(col_name))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the signed seconds from `start_col` to `end_col`, flooring each to whole seconds first."""
    return F.expr(f"{_epoch_seconds_sql(end_col)} - {_epoch_seconds_sql(start_col)}")


def hour_start(col_name: str) -> Column:
    """Truncate a `timestamp_ntz` column to the hour and return it as a UTC timestamp."""
    seconds_sql = _epoch_seconds_sql(col_name)
    return F.expr(f"timestamp_seconds({seconds_sql} - pmod({seconds_sql}, 3600))")


def month_start(col_name: str) -> Column:
    """Return the first day of the month for a `timestamp_ntz` column."""
    return F.expr(f"trunc(CAST({quote_identifier(col_name)} AS DATE), 'month')")
