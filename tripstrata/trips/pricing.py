"""Expected-fare regression models and trip type clustering."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.operators.clustering import Cluster, assign_clusters, k_means
from tripstrata.operators.joins import join_segments
from tripstrata.operators.regression import (
    fit_linear_regression,
    fit_shrinkage_regressions,
)
from tripstrata.trips.fares import FARE

# A fare is suspect if it deviates from the expected fare by more than this factor.
SUSPECT_FACTOR = 2.0

# One refit per factor, each excluding fares that deviate from the previous fit by more than that factor.
_REFIT_FACTORS = (SUSPECT_FACTOR, 1.5)
# Weight, in trips, of the overall tariff as a prior in each rate code's fit.
_PRIOR_TRIPS = 0.1
_MIN_FARE = 0.01

TYPE_FEATURES = {
    "log_distance": "trip_distance",
    "log_minutes": "trip_duration_min",
    "log_fare": FARE,
}


def fit_tariff(clean: DataFrame) -> DataFrame:
    """Fit a linear tariff to all trips, returning one row with the base fare and per-mile and per-minute rates."""
    return fit_linear_regression(
        clean, FARE, "trip_distance", "trip_duration_min"
    ).selectExpr(
        "row_count AS total_trips",
        "intercept AS base_fare",
        "x_slope AS per_mile",
        "z_slope AS per_minute",
        "rmse",
    )


@dataclass(frozen=True)
class FareModel:
    """A linear tariff per rate code seen in training, with the `overall` tariff as a fallback for other codes."""

    tariffs: DataFrame

    def score(self, clean: DataFrame, factor: float = SUSPECT_FACTOR) -> DataFrame:
        """Add a positive `expected_fare` and flag fares that deviate from it by more than `factor` as `suspect`.

        Unlike an outlier fence, this allows high fares on long trips. A model trained on no trips returns no rows.
        """
        overall = self.tariffs.filter("overall").first()
        with_tariffs = join_segments(
            clean,
            self.tariffs.filter("NOT overall").drop("overall"),
            ["ratecodeid"],
            "left",
        )
        tariff = F.coalesce("tariff", F.lit(overall.tariff if overall else [0.0] * 3))
        prediction = (
            tariff[0]
            + tariff[1] * F.col("trip_distance")
            + tariff[2] * F.col("trip_duration_min")
        )
        expected = F.greatest(prediction, F.lit(_MIN_FARE))
        is_suspect = ~F.col(FARE).between(expected / factor, expected * factor)
        scored = with_tariffs.withColumns(
            {"expected_fare": expected, "suspect": is_suspect}
        ).drop("tariff")
        return scored if overall else scored.limit(0)


def _fit_per_rate_code(trips: DataFrame) -> FareModel:
    fits = fit_shrinkage_regressions(
        trips, FARE, "trip_distance", "trip_duration_min", "ratecodeid", _PRIOR_TRIPS
    )
    tariff_expr = "if(intercept IS NULL, array(target_mean, 0, 0), array(intercept, x_slope, z_slope)) AS tariff"
    return FareModel(fits.selectExpr("ratecodeid", "overall", tariff_expr))


def fit_fare_model(clean: DataFrame) -> FareModel:
    """Fit a tariff per rate code. The input is read three times, so persist it first.

    Data capture errors would bias a least-squares fit, so the model is refitted without the fares
    that deviate most from its predictions.
    """
    model = _fit_per_rate_code(clean)
    for factor in _REFIT_FACTORS:
        refitted = _fit_per_rate_code(model.score(clean, factor).filter("NOT suspect"))
        if not refitted.tariffs.isEmpty():
            model = refitted
    return model


def score_month(clean: DataFrame, month: date) -> DataFrame:
    """Score one monthly file's trips with a model trained on earlier files. Return no rows if there are none."""
    file_month = F.col("file_month")
    return fit_fare_model(clean.filter(file_month < month)).score(
        clean.filter(file_month == month)
    )


def with_type_features(clean: DataFrame) -> DataFrame:
    """Add log-transformed distance, duration and fare, so equal ratios are equally far apart in feature space."""
    return clean.withColumns(
        {feature: F.ln(measure) for feature, measure in TYPE_FEATURES.items()}
    )


def fit_trip_types(clean: DataFrame, k: int = 4) -> list[Cluster]:
    """Cluster trips into `k` types, ordered by ascending fare. The input is read repeatedly, so persist it first."""
    return k_means(with_type_features(clean), list(TYPE_FEATURES), k)


def label_trip_types(clean: DataFrame, clusters: list[Cluster]) -> DataFrame:
    """Add `cluster`, the 1-based index of the centroid nearest to each trip."""
    labelled = assign_clusters(
        with_type_features(clean),
        list(TYPE_FEATURES),
        [cluster.centre for cluster in clusters],
    )
    return labelled.drop("squared_distance", *TYPE_FEATURES)
