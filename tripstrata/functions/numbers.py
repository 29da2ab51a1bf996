"""Numeric column expressions that safely handle empty and dirty input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstrata.functions.quoting import quote_identifier


def finite_or_null(col_name: str) -> Column:
    """Cast a column to double, replacing NaN and infinite values with null."""
    value_sql = f"CAST({quote_identifier(col_name)} AS DOUBLE)"
    return F.expr(f"if(abs({value_sql}) < double('Infinity'), {value_sql}, NULL)")


def percent(part: Column, total: Column) -> Column:
    """Return 100 * part / total, or null if `total` is zero."""
    return F.try_divide(part * 100.0, total)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum `amount`, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0))


def sum_if(condition: Column, amount: Column) -> Column:
    """Sum `amount` over rows matching `condition`, returning 0 if none match."""
    return sum_or_zero(F.when(condition, amount))


def bucket(col_name: str, width: float = 1) -> Column:
    """Return the index k of the half-open bucket [k * width, (k + 1) * width) containing each value."""
    return F.floor(F.col(quote_identifier(col_name)) / width)
