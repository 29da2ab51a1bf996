"""K-means clustering for low-dimensional data.

Spark ML's k-means is fitted on all points with several initializations to guard against a poor local optimum.
Lloyd's algorithm then refines the best result, so that tie-breaking, cluster sizes and means are exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.quoting import quote_identifiers

Point = tuple[float, ...]


class Cluster(NamedTuple):
    """A cluster centre and the exact number of points assigned to it."""

    centre: Point
    size: int


def _find_initial_centres(
    points_df: DataFrame, columns: Sequence[str], k: int, tolerance: float, n_init: int
) -> list[Point]:
    # Collapse duplicate points into one weighted point. Sorting makes the random initialization reproducible.
    weighted_df = (
        points_df.groupBy(F.array(*quote_identifiers(columns)).alias("point"))
        .count()
        .sortWithinPartitions("point")
    )
    features_df = weighted_df.select(
        array_to_vector(F.col("point")).alias("features"), "count"
    ).persist()
    try:
        if features_df.isEmpty():
            return []
        estimators = (
            KMeans(k=k, seed=seed, tol=tolerance / 2, weightCol="count")
            for seed in range(n_init)
        )
        best_model = min(
            (estimator.fit(features_df) for estimator in estimators),
            key=lambda model: model.summary.trainingCost,
        )
        return [tuple(centre.tolist()) for centre in best_model.clusterCenters()]
    finally:
        features_df.unpersist()


def assign_clusters(
    points_df: DataFrame, columns: Sequence[str], centres: Sequence[Point]
) -> DataFrame:
    """Add `cluster` (the 1-based index of the nearest centre, lowest on ties) and `squared_distance`."""
    distance_exprs = (
        " + ".join(
            f"({name} - {value!r}D) * ({name} - {value!r}D)"
            for name, value in zip(quote_identifiers(columns), centre)
        )
        for centre in centres
    )
    distances_df = points_df.selectExpr(
        "*", f"CAST(array({', '.join(distance_exprs)}) AS ARRAY<DOUBLE>) AS _distances"
    )
    return distances_df.selectExpr(
        "*",
        "CAST(array_position(_distances, array_min(_distances)) AS INT) AS cluster",
        "array_min(_distances) AS squared_distance",
    ).drop("_distances")


def k_means(
    points_df: DataFrame,
    columns: Sequence[str],
    k: int,
    tolerance: float = 0.02,
    n_init: int = 4,
) -> list[Cluster]:
    """Group finite points into `k` clusters (k >= 2), or one per distinct point if there are fewer than `k`.

    No cluster is empty, and each coordinate of a centre is within `tolerance` of the cluster mean.
    Clusters are sorted by their last coordinate. The input is scanned multiple times, so stage it first.
    """
    quoted_cols = quote_identifiers(columns)
    # Clamp to [min, max] so that the mean of identical points is exactly that point.
    means_sql = ", ".join(
        f"least(greatest(avg({name}), min({name})), max({name}))"
        for name in quoted_cols
    )
    centres = _find_initial_centres(points_df, columns, k, tolerance, n_init)
    while centres:
        centres = sorted(set(centres), key=lambda centre: centre[::-1])
        assigned_df = assign_clusters(points_df, columns, centres)
        stats_df = assigned_df.groupBy("cluster").agg(
            F.expr("count(*) AS size"),
            F.expr(f"array({means_sql}) AS mean"),
            F.expr("max(squared_distance) AS radius"),
        )
        cluster_stats = sorted(stats_df.collect())
        means = [tuple(stats.mean) for stats in cluster_stats]
        if len(cluster_stats) < k and any(stats.radius > 0 for stats in cluster_stats):
            means.append(
                tuple(
                    assigned_df.agg(
                        F.max_by(F.array(*quoted_cols), "squared_distance")
                    ).first()[0]
                )
            )
        elif (
            len(cluster_stats) == len(centres)
            and np.abs(np.subtract(means, centres)).max() <= tolerance
        ):
            return [
                Cluster(centre, stats.size)
                for centre, stats in zip(centres, cluster_stats)
            ]
        centres = means
    return []
