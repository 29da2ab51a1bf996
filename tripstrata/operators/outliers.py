"""Outlier detection with Tukey's fences: values more than `multiplier` interquartile ranges below Q1 or above Q3.

A `rank_error` of 0 computes exact quartiles, which are reproducible across clusters. Any other value
allows their rank to be off by that fraction of the rows, which can reduce the number of passes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.numbers import finite_or_null, percent, sum_or_zero
from tripstrata.functions.quoting import quote_identifier
from tripstrata.operators.frames import coalesce_for_sketch
from tripstrata.operators.joins import join_segments
from tripstrata.operators.quantiles import (
    UNIT_RANGE,
    Range,
    exact_quantiles,
    exact_quantiles_by,
    approx_quantiles,
)
from tripstrata.sources.scratch import stage

EXACT = 0.0

# Defaults: Q1 and Q3 with a 1% rank error, and fences 1.5 * IQR beyond them.
QUARTILES = (0.25, 0.75)
RANK_ERROR = 0.01
IQR_MULTIPLIER = 1.5


@dataclass(frozen=True)
class Fences:
    """Tukey's fences from the quartiles of `value_count` values, with `reach` as the IQR multiplier.

    If there are no values, the quartiles are None and nothing is an outlier.
    """

    value_count: int
    q1: float | None
    q3: float | None
    reach: float = IQR_MULTIPLIER

    @property
    def lower_bound(self) -> float | None:
        """The threshold below which a value is an outlier."""
        return self.q1 - self.reach * (self.q3 - self.q1) if self.value_count else None

    @property
    def upper_bound(self) -> float | None:
        """The threshold above which a value is an outlier."""
        return self.q3 + self.reach * (self.q3 - self.q1) if self.value_count else None

    def exclude(self, column: str) -> Column:
        """Return a predicate that is true for outliers. The bounds are literals, which enables predicate pushdown."""
        if not self.value_count:
            return F.lit(False)
        value = F.col(quote_identifier(column))
        return (value < self.lower_bound) | (value > self.upper_bound)

    def columns(self, *names: str) -> list[Column]:
        """Return the requested attributes (`q1`, `q3`, `lower_bound`, `upper_bound`) as literal columns."""
        return [F.lit(getattr(self, name)).cast("double").alias(name) for name in names]


def _with_bounds(quartiles_df: DataFrame, multiplier: float) -> DataFrame:
    unpacked_df = quartiles_df.selectExpr(
        "*", "quantiles[0] AS q1", "quantiles[1] AS q3"
    ).drop("quantiles")
    margin_sql = f"double('{multiplier!r}') * (q3 - q1)"
    return unpacked_df.selectExpr(
        "*",
        "q3 - q1 AS iqr",
        f"q1 - {margin_sql} AS lower_bound",
        f"q3 + {margin_sql} AS upper_bound",
    )


def compute_fences(
    df: DataFrame,
    column: str,
    rank_error: float = RANK_ERROR,
    multiplier: float = IQR_MULTIPLIER,
    weight: str | None = None,
    usual_range: Range = UNIT_RANGE,
) -> Fences:
    """Compute fences for the whole DataFrame from a histogram whose bins are merged in parallel."""
    count, quartiles = exact_quantiles(
        df, column, QUARTILES, weight, usual_range, rank_error
    )
    return Fences(count, *quartiles, multiplier)


def compute_segment_fences(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    rank_error: float = RANK_ERROR,
    multiplier: float = IQR_MULTIPLIER,
    usual_range: Range = UNIT_RANGE,
) -> DataFrame:
    """Compute `value_count`, `q1`, `q3`, `iqr`, `lower_bound` and `upper_bound` per segment.

    The result is staged so that all downstream tasks see the same fences.
    """
    if rank_error == EXACT:
        return _with_bounds(
            exact_quantiles_by(df, column, QUARTILES, by, usual_range=usual_range),
            multiplier,
        )
    value = finite_or_null(column)
    agg_exprs = [
        F.count(value).alias("value_count"),
        approx_quantiles(value, QUARTILES, rank_error).alias("quantiles"),
    ]
    return stage(
        _with_bounds(coalesce_for_sketch(df).groupBy(*by).agg(*agg_exprs), multiplier)
    )


def flag_outliers_by_segment(
    df: DataFrame, column: str, by: Sequence[str], fences_df: DataFrame
) -> DataFrame:
    """Join each row to its segment's fences and add an `is_outlier` flag."""
    is_outlier = F.expr(
        f"{quote_identifier(column)} NOT BETWEEN lower_bound AND upper_bound"
    )
    return join_segments(df, fences_df, by).withColumn("is_outlier", is_outlier)


def summarise_outliers(
    outliers_df: DataFrame, column: str, fences: Fences
) -> DataFrame:
    """Summarise the outliers found by `fences` in one row: count, percentage of all values, mean and sum."""
    return outliers_df.agg(
        F.count("*").alias("outlier_count"),
        percent(F.count("*"), F.lit(fences.value_count)).alias("outlier_pct"),
        F.avg(quote_identifier(column)).alias("outlier_mean"),
        sum_or_zero(quote_identifier(column)).alias("outlier_sum"),
    )


def trim_until_stable(
    df: DataFrame,
    column: str,
    multiplier: float = IQR_MULTIPLIER,
    usual_range: Range = UNIT_RANGE,
) -> Iterator[tuple[Fences, int]]:
    """Remove outliers with exact fences until none remain, yielding each iteration's fences and removed row count.

    The input is scanned once. All iterations run on the row counts per distinct value.
    """
    counts_df = stage(df.groupBy(finite_or_null(column).alias("value")).count())
    fences = compute_fences(counts_df, "value", EXACT, multiplier, "count", usual_range)
    low, high = float("-inf"), float("inf")
    while fences.value_count:
        low = max(low, fences.lower_bound)
        high = min(high, fences.upper_bound)
        remaining_df = counts_df.filter(F.col("value").between(low, high))
        next_fences = compute_fences(
            remaining_df, "value", EXACT, multiplier, "count", usual_range
        )
        removed_count = fences.value_count - next_fences.value_count
        yield fences, removed_count
        if not removed_count:
            return
        fences = next_fences
