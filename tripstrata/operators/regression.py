"""Two-feature least squares regression, solved in closed form from aggregated moments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tripstrata.sources.scratch import stage

# Features whose squared correlation is this close to 1 are collinear, up to rounding error.
_COLLINEARITY_TOLERANCE = 1e-12
_COVARIANCE_PAIRS = ("xx", "zz", "yy", "xz", "xy", "zy")


def _compute_moments(
    grouped: GroupedData, y: str, x: str, z: str, *extra_aggs: Column
) -> DataFrame:
    columns = {"x": x, "y": y, "z": z}
    return grouped.agg(
        F.count("*").alias("row_count"),
        *[F.avg(column).alias(f"{var}_mean") for var, column in columns.items()],
        *[
            F.covar_pop(columns[a], columns[b]).alias(a + b)
            for a, b in _COVARIANCE_PAIRS
        ],
        ((F.count("*") >= 3) & (F.min(x) < F.max(x)) & (F.min(z) < F.max(z))).alias(
            "spread_out"
        ),
        *extra_aggs,
    )


def _solve_coefficients(moments_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    has_unique_solution = (
        f"spread_out AND xx * zz - xz * xz > {_COLLINEARITY_TOLERANCE} * xx * zz"
    )
    slopes_df = moments_df.selectExpr(
        "*", f"if({has_unique_solution}, xx * zz - xz * xz, NULL) AS determinant"
    ).selectExpr(
        "*",
        "(xy * zz - zy * xz) / determinant AS x_slope",
        "(zy * xx - xy * xz) / determinant AS z_slope",
    )
    return slopes_df.select(
        *group_by,
        "row_count",
        F.col("y_mean").alias("target_mean"),
        F.expr("y_mean - x_slope * x_mean - z_slope * z_mean AS intercept"),
        "x_slope",
        "z_slope",
        F.expr(
            "if(determinant IS NULL, NULL, sqrt(greatest(yy - x_slope * xy - z_slope * zy, 0))) AS rmse"
        ),
    )


def fit_linear_regression(
    df: DataFrame, target: str, x: str, z: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Fit target = intercept + x_slope * x + z_slope * z, overall or per segment, in one pass.

    Returns `row_count`, `target_mean`, the three coefficients and `rmse`. The last four are null when
    there is no unique solution. Rows with a null or NaN in any of the three columns are excluded. Uses
    central moments so that precision does not degrade as the row count grows.
    """
    return _solve_coefficients(
        _compute_moments(
            df.dropna(subset=[target, x, z]).groupBy(*group_by), target, x, z
        ),
        group_by,
    )


def fit_shrinkage_regressions(
    df: DataFrame, target: str, x: str, z: str, group_by: str, prior_weight: float
) -> DataFrame:
    """Fit `fit_linear_regression` models per segment, with shrinkage towards the global model.

    Each segment is fitted as if it had `prior_weight` extra rows from the global distribution. Even a
    single row affects its fit, and the prior matters less as the segment grows. The global model is
    also returned, flagged as `overall`.
    """
    complete_df = df.dropna(subset=[target, x, z])
    moments_df = stage(
        _compute_moments(
            complete_df.rollup(group_by),
            target,
            x,
            z,
            (F.grouping(group_by) == 1).alias("overall"),
        )
    )
    if prior := moments_df.filter("overall").first():
        weight = F.col("row_count") / (F.col("row_count") + prior_weight)
        mean_diffs = {var: F.col(f"{var}_mean") - prior[f"{var}_mean"] for var in "xyz"}
        means = {
            f"{var}_mean": prior[f"{var}_mean"] + weight * mean_diffs[var]
            for var in "xyz"
        }
        covariances = {
            a
            + b: weight * F.col(a + b)
            + (1 - weight) * (prior[a + b] + weight * mean_diffs[a] * mean_diffs[b])
            for a, b in _COVARIANCE_PAIRS
        }
        moments_df = moments_df.withColumns(
            means | covariances | {"spread_out": F.lit(prior.spread_out)}
        )
    return _solve_coefficients(moments_df, [group_by, "overall"])
