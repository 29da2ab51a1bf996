"""Test that approximate and ML results stay within their error bounds and are otherwise exact."""

import numpy as np
import pandas as pd
import pytest

from tests.comparing import assert_matches_sql, connect_duckdb, to_sorted_rows
from tripstrata.queries import fares, profiling, transit, transit_sql
from tripstrata.queries.shared_sql import LAYERS


@pytest.fixture(scope="module", params=["generated_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def duck(data_dir):
    with connect_duckdb(data_dir) as connection:
        yield connection


@pytest.fixture(scope="module")
def clean(duck):
    return duck.sql(f"WITH {LAYERS} FROM clean").df()


def assert_within_rank_error(value, values, quantile, rank_error):
    """Assert that `value` occurs in `values` at a rank within `rank_error` * n + 1 of `quantile` * n."""
    sorted_values = np.sort(np.asarray(values))
    min_rank = np.searchsorted(sorted_values, value, "left") + 1
    max_rank = np.searchsorted(sorted_values, value, "right")
    tolerance = rank_error * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def get_expected_outliers(amounts, quartiles, rank_error=0.01):
    """Validate the reported quartiles and return the amounts outside their IQR bounds."""
    assert_within_rank_error(quartiles.q1, amounts, 0.25, rank_error)
    assert_within_rank_error(quartiles.q3, amounts, 0.75, rank_error)
    margin = 1.5 * (quartiles.q3 - quartiles.q1)
    return amounts[
        (amounts < quartiles.q1 - margin) | (amounts > quartiles.q3 + margin)
    ]


def test_iqr_bounds_match_approximate_quartiles(spark, data_dir, clean):
    result = fares.fare_iqr_bounds(spark, data_dir).first()
    assert result.clean_trips == len(clean)
    assert_within_rank_error(result.q1, clean.fare_amount, 0.25, 0.01)
    assert_within_rank_error(result.q3, clean.fare_amount, 0.75, 0.01)
    iqr = result.q3 - result.q1
    assert (result.iqr, result.lower_bound, result.upper_bound) == (
        iqr,
        result.q1 - 1.5 * iqr,
        result.q3 + 1.5 * iqr,
    )


def test_outlier_kpis_are_exact_for_reported_quartiles(spark, data_dir, clean):
    result = fares.outlier_kpis(spark, data_dir).first()
    outliers = get_expected_outliers(clean.fare_amount, result)
    assert (result.clean_trips, result.outlier_trips) == (len(clean), len(outliers))
    expected = (100 * len(outliers) / len(clean), outliers.mean(), outliers.sum())
    assert (result.outlier_pct, result.avg_fare, result.revenue) == pytest.approx(
        expected
    )


def test_gold_outliers_are_exact_for_reported_quartiles(spark, data_dir, duck, clean):
    outliers_df = fares.gold_fare_outliers(spark, data_dir)
    (quartiles,) = outliers_df.select("q1", "q3").distinct().collect()
    duck.register(
        "unusual", get_expected_outliers(clean.fare_amount, quartiles).to_frame()
    )
    assert_matches_sql(
        outliers_df.drop("q1", "q3"),
        duck,
        f"WITH {LAYERS} FROM clean SEMI JOIN unusual USING (fare_amount)",
    )


def test_iqr_bounds_are_computed_per_zone_pair(spark, data_dir, duck):
    grouped = duck.sql(
        f"WITH {LAYERS} SELECT pulocationid, dolocationid, list(fare_amount) FROM clean GROUP BY 1, 2"
    )
    fares_by_pair = {
        (origin, destination): np.array(amounts)
        for origin, destination, amounts in grouped.fetchall()
    }
    for row in fares.zone_pair_fences_approx(spark, data_dir).collect():
        amounts = fares_by_pair.pop((row.pulocationid, row.dolocationid))
        assert (row.total_trips, row.outlier_trips) == (
            len(amounts),
            len(get_expected_outliers(amounts, row)),
        )
    assert not fares_by_pair


def test_tail_quantiles_are_within_rank_error(spark, data_dir, duck):
    typed_pdf = duck.sql(f"WITH {LAYERS} FROM typed").df()
    quantiles = {
        "p01": 0.01,
        "p25": 0.25,
        "p50": 0.5,
        "p75": 0.75,
        "p99": 0.99,
        "p999": 0.999,
    }
    results = profiling.profile_quantiles_approx(spark, data_dir).collect()
    assert [row.measure for row in results] == [
        "fare_amount",
        "trip_distance",
        "trip_duration_min",
    ]
    for row in results:
        values = typed_pdf[row.measure][np.isfinite(typed_pdf[row.measure])]
        assert row.value_count == len(values)
        for name, quantile in quantiles.items():
            assert_within_rank_error(row[name], values, quantile, 0.0005)


def test_cardinalities_are_within_five_percent(spark, data_dir, duck):
    results = profiling.profile_cardinality_approx(spark, data_dir).collect()
    assert [row.column_name for row in results] == duck.table("trips").columns
    for name, non_null_count, estimate in results:
        [(expected_count, distinct_count)] = duck.sql(
            f"SELECT count({name}), count(DISTINCT {name}) FROM trips"
        ).fetchall()
        assert non_null_count == expected_count
        assert abs(estimate - distinct_count) <= (
            max(0.05 * distinct_count, 2) if distinct_count else 0
        )


def test_area_density_has_approximate_vehicle_counts_and_exact_report_counts(
    spark, data_dir, duck
):
    actual_rows = to_sorted_rows(transit.transit_area_density(spark, data_dir))
    exact_rows = to_sorted_rows(
        duck.sql(transit_sql.EXACT_AREA_DENSITY).to_arrow_table()
    )
    assert [row[:-1] for row in actual_rows] == [row[:-1] for row in exact_rows]
    for (*_, estimate), (*_, vehicle_count) in zip(actual_rows, exact_rows):
        assert estimate >= 1
        assert abs(estimate - vehicle_count) <= max(0.1 * vehicle_count, 2)


def test_lag_quantiles_are_within_rank_error(spark, data_dir, duck):
    results = transit.transit_feed_lateness(spark, data_dir).collect()
    assert sorted(row.feed for row in results) == [
        "arrival_updates",
        "service_alerts",
        "vehicle_positions",
    ]
    for row in results:
        feed_pdf = (
            duck.sql(
                f"SELECT DISTINCT message_id, received_at, reported_at FROM {row.feed}"
            )
            .df()
            .dropna()
        )
        lags = (
            feed_pdf.received_at.dt.floor("s") - feed_pdf.reported_at.dt.floor("s")
        ) // pd.Timedelta(seconds=1)
        assert (row.messages, row.ahead, row.over_30_minutes) == (
            len(lags),
            (lags < 0).sum(),
            (lags > 1800).sum(),
        )
        for name, quantile in {
            "p50_lag": 0.5,
            "p95_lag": 0.95,
            "p99_lag": 0.99,
        }.items():
            assert_within_rank_error(row[name], lags, quantile, 0.001)


def test_fare_model_beats_mean_per_mile_baseline_on_holdout_month(
    spark, data_dir, clean
):
    scored = fares.fare_residual_outliers(spark, data_dir).toPandas()
    is_latest_month = clean.file_month == clean.file_month.max()
    training = clean[~is_latest_month]
    holdout = clean[is_latest_month]
    assert sorted(zip(scored.trip_id, scored.fare_amount)) == sorted(
        zip(holdout.trip_id, holdout.fare_amount)
    )
    assert (np.isfinite(scored.expected_fare) & (scored.expected_fare > 0)).all()
    is_outlier = (scored.fare_amount < scored.expected_fare / 2) | (
        scored.fare_amount > 2 * scored.expected_fare
    )
    assert (scored.suspect == is_outlier).all()

    mean_fare_by_mile = training.fare_amount.groupby(
        np.floor(training.trip_distance)
    ).mean()
    baseline = (
        np.floor(holdout.trip_distance)
        .map(mean_fare_by_mile)
        .fillna(training.fare_amount.mean())
    )
    assert (scored.fare_amount - scored.expected_fare).abs().mean() <= 0.9 * (
        holdout.fare_amount - baseline
    ).abs().mean()


def assign_nearest_centres(points, centres):
    squared_distances = ((points[:, None] - centres) ** 2).sum(axis=2)
    return squared_distances.argmin(axis=1), squared_distances.min(axis=1).sum()


def reference_min_inertia(points, k, n_init=8):
    rng, inertias = np.random.default_rng(0), []
    for _ in range(n_init):
        centres = rng.choice(np.unique(points, axis=0), k, replace=False)
        for _ in range(25):
            labels, inertia = assign_nearest_centres(points, centres)
            centres = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        inertias.append(inertia)
    return min(inertias)


def test_trip_type_clusters_have_low_inertia_and_per_cluster_iqr_bounds(
    spark, data_dir, clean
):
    clusters = fares.trip_type_clusters(spark, data_dir).toPandas()
    points = np.log(
        clean[["trip_distance", "trip_duration_min", "fare_amount"]].to_numpy()
    )
    centres = clusters[["log_distance", "log_minutes", "log_fare"]].to_numpy()
    labels, inertia = assign_nearest_centres(points, centres)
    assert list(clusters.cluster) == [1, 2, 3, 4]
    assert clusters.log_fare.is_monotonic_increasing
    assert list(clusters.total_trips) == list(np.bincount(labels))
    for label, centre in enumerate(centres):
        assert centre == pytest.approx(points[labels == label].mean(axis=0), abs=0.05)
    assert inertia <= 1.05 * reference_min_inertia(points, 4)

    outlier_stats = sorted(fares.outliers_by_learned_type(spark, data_dir).collect())
    assert [row.total_trips for row in outlier_stats] == list(clusters.total_trips)
    for row in outlier_stats:
        assert row.outlier_trips == len(
            get_expected_outliers(
                clean.fare_amount[labels == row.cluster - 1], row, rank_error=0
            )
        )


@pytest.mark.parametrize(
    ("query", "wanted"),
    [
        (fares.fare_iqr_bounds, [(0, None, None, None, None, None)]),
        (fares.outlier_kpis, [(0, None, None, 0, None, None, 0.0)]),
        (fares.fare_model_fit, [(0, None, None, None, None)]),
        (fares.gold_fare_outliers, []),
        (fares.zone_pair_fences_approx, []),
        (fares.fare_residual_outliers, []),
        (fares.trip_type_clusters, []),
        (fares.outliers_by_learned_type, []),
    ],
)
def test_empty_input_produces_no_estimates(spark, empty_data, query, wanted):
    assert to_sorted_rows(query(spark, empty_data)) == wanted
