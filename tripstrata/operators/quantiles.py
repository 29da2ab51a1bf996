"""Approximate and exact quantiles without sorting the data or collecting it on a single node.

Spark's exact `percentile_disc` holds all distinct values of a group in one task. Instead, each pass here
builds a histogram with a fixed number of equal-width bins and finds the bin containing the target rank.
If that bin has a single distinct value, it is the quantile. Otherwise, the next pass subdivides that bin.
Prices in cents converge in the first pass, arbitrary doubles in about three.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.numbers import finite_or_null
from tripstrata.operators.joins import join_segments
from tripstrata.sources.scratch import stage

# Bins per pass. Together with the underflow and overflow bins, this bounds the size of every window below.
HISTOGRAM_BINS = 1 << 16

Range = tuple[float, float]
UNIT_RANGE = (0.0, 1.0)


def approx_quantiles(
    value: Column, probabilities: Sequence[float], rank_error: float
) -> Column:
    """Return an aggregate expression for observed values within `rank_error` * n ranks of the exact quantiles."""
    # Merging sketches from many tasks loses accuracy, so request ten times the required accuracy.
    return F.percentile_approx(value, list(probabilities), math.ceil(10 / rank_error))


def _select_weighted_values(
    df: DataFrame, column: str, group_by: Sequence[str], weight_column: str | None
) -> DataFrame:
    weight = F.col(weight_column) if weight_column else F.lit(1)
    return df.select(
        *group_by, finite_or_null(column).alias("_value"), weight.alias("_weight")
    ).filter("_value IS NOT NULL")


def _build_quantile_searches(
    probabilities: Sequence[float], ranges: Sequence[Range]
) -> Column:
    search_exprs = (
        f"struct({index} AS _search, CAST('{probability!r}' AS DECIMAL(13, 12)) AS _share,"
        f" double('{low!r}') AS _low, double('{high!r}') AS _high)"
        for index, (probability, (low, high)) in enumerate(zip(probabilities, ranges))
    )
    return F.expr(f"array({', '.join(search_exprs)})")


def _narrow_quantile_bounds(values_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Run one histogram pass, returning the min and max of the target rank's bin for each segment and search."""
    # Halve the operands so the range width does not overflow when its bounds are near the limits of a double.
    bin_index = F.expr(
        f"""CASE WHEN _value < _low THEN -1
                 WHEN _value > _high THEN {HISTOGRAM_BINS + 1}
                 WHEN _low = _high THEN 0
                 WHEN _high - _low < 1e300 THEN floor((_value - _low) / (_high - _low) * {HISTOGRAM_BINS})
                 ELSE floor((_value / 2 - _low / 2) / (_high / 2 - _low / 2) * {HISTOGRAM_BINS}) END AS _cell"""
    )
    histogram_df = (
        values_df.select(*group_by, "_value", "_weight", F.inline("_searches"))
        .groupBy(*group_by, "_search", "_share", bin_index)
        .agg(
            F.sum("_weight").alias("_count"),
            F.min("_value").alias("_low"),
            F.max("_value").alias("_high"),
        )
    )
    window = Window.partitionBy(*group_by, "_search")
    cumulative_df = histogram_df.withColumns(
        {
            "_reached": F.sum("_count").over(window.orderBy("_cell")),
            "_total": F.sum("_count").over(window),
        }
    )
    target_bins_df = cumulative_df.filter(
        "greatest(ceil(_share * _total), 1) BETWEEN _reached - _count + 1 AND _reached"
    )
    return target_bins_df.select(
        *group_by, "_search", "_share", "_low", "_high", "_count", "_total"
    )


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    weight_column: str | None = None,
    usual_range: Range = UNIT_RANGE,
    rank_error: float = 0.0,
) -> tuple[int, list[float | None]]:
    """Return the finite value count n and, for each probability p, the value at rank ceil(p * n).

    `weight_column` holds each row's frequency weight. `usual_range` is the initial search range; it only
    affects the number of passes, not the result. With a nonzero `rank_error`, the search stops early and
    returns observed values within `rank_error` * n ranks of the exact quantiles.
    """
    values_df = _select_weighted_values(df, column, (), weight_column)
    ranges = [usual_range] * len(probabilities)
    while True:
        target_bins = sorted(
            _narrow_quantile_bounds(
                values_df.withColumn(
                    "_searches", _build_quantile_searches(probabilities, ranges)
                ),
                (),
            ).collect()
        )
        if not target_bins:
            return 0, [None] * len(probabilities)
        ranges = [(row["_low"], row["_high"]) for row in target_bins]
        if all(
            row["_low"] == row["_high"] or row["_count"] <= rank_error * row["_total"]
            for row in target_bins
        ):
            return target_bins[0]["_total"], [low for low, _ in ranges]


def exact_quantiles_by(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    group_by: Sequence[str],
    weight_column: str | None = None,
    usual_range: Range = UNIT_RANGE,
) -> DataFrame:
    """Compute `exact_quantiles` per segment, returning the grouping columns, `value_count` and a `quantiles` array."""
    values_df = _select_weighted_values(df, column, group_by, weight_column)
    search_df = values_df.withColumn(
        "_searches",
        _build_quantile_searches(probabilities, [usual_range] * len(probabilities)),
    )
    while True:
        bounds_df = stage(
            _narrow_quantile_bounds(search_df, group_by)
            .groupBy(*group_by, "_total")
            .agg(
                F.expr(
                    "array_sort(collect_list(struct(_search, _share, _low, _high))) AS _searches"
                )
            )
        )
        if bounds_df.filter(
            "exists(_searches, search -> search._low < search._high)"
        ).isEmpty():
            return bounds_df.select(
                *group_by,
                F.expr("_total AS value_count"),
                F.expr("_searches._low AS quantiles"),
            )
        search_df = join_segments(values_df, bounds_df.drop("_total"), group_by)


def get_segment_quantiles(segment_column: str, segment: str) -> Column:
    """Return an aggregate that extracts a segment's quantiles from `exact_quantiles_by` output (null if no values)."""
    return F.max(F.when(F.col(segment_column) == segment, F.col("quantiles")))
