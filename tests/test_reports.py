"""Test reports against hand-computed results. All trips are synthetic and deliberately corrupted where noted."""

from datetime import date, timedelta

import pytest

from tests.comparing import to_sorted_rows
from tests.samples import (
    FEBRUARY,
    JANUARY,
    ZONES,
    create_df,
    make_trip,
    write_data_folder,
)
from tripstrata.queries import cleaning, fares, marts, profiling
from tripstrata.trips.quality import detect_daily_volume_anomalies

QUARTER_DAYS = [JANUARY + timedelta(days) for days in range(91)]
FEBRUARY_DAYS = [day for day in QUARTER_DAYS if day.month == 2]


@pytest.mark.parametrize(
    ("damage", "verdicts"),
    [
        (lambda day, rows: rows, {}),
        (lambda day, rows: rows[::2], dict.fromkeys(FEBRUARY_DAYS, "low")),
        (
            lambda day, rows: rows * 2 if day.day == 7 else rows,
            {date(2024, 2, 7): "high"},
        ),
        (lambda day, rows: rows * 2, dict.fromkeys(FEBRUARY_DAYS, "high")),
        (
            lambda day, rows: rows if day.day < 15 else rows[:1] * (day.day == 20),
            dict.fromkeys(FEBRUARY_DAYS[14:], "missing") | {date(2024, 2, 20): "low"},
        ),
        (
            lambda day, rows: [row | {"fare_amount": 0.0} for row in rows],
            dict.fromkeys(FEBRUARY_DAYS, "missing"),
        ),
    ],
    ids=[
        "whole",
        "every second trip",
        "a day twice",
        "the month twice",
        "cut off",
        "all invalid",
    ],
)
def test_volume_check_flags_only_corrupted_february_days(spark, damage, verdicts):
    raw_trips = []
    for day in QUARTER_DAYS:
        rows = [
            make_trip(n, f"{day} 08:00", file_month=day.replace(day=1))
            for n in range(4 if day.weekday() > 4 else 10)
        ]
        raw_trips += damage(day, rows) if day.month == 2 else rows
    result_df = detect_daily_volume_anomalies(create_df(spark, "trips", raw_trips))
    assert (
        dict(result_df.select("pickup_date", "verdict").collect())
        == dict.fromkeys(QUARTER_DAYS, "ok") | verdicts
    )


def test_volume_check_has_no_baseline_for_single_month(spark):
    result_df = detect_daily_volume_anomalies(
        create_df(spark, "trips", [make_trip(1), make_trip(1)])
    )
    assert to_sorted_rows(result_df.filter("verdict <> 'missing'")) == [
        (date(2024, 1, 15), 2, 1, None, None, "unjudged")
    ]


def test_refund_report_lists_only_clean_charges_with_matching_refund(spark, tmp_path):
    fares_by_trip = {
        1: [12.0, 12.0, -12.0],
        2: [12.0, -5.0],
        3: [-12.0],
        4: [600.0, -600.0],
        5: [12.0],
    }
    rows = [
        make_trip(trip_id, fare_amount=fare)
        for trip_id in fares_by_trip
        for fare in fares_by_trip[trip_id]
    ]
    data_dir = write_data_folder(tmp_path, trips=[*rows, make_trip(1, tip_amount=9.0)])
    assert to_sorted_rows(cleaning.refunded_clean_trips(spark, data_dir)) == [
        (1, 12.0, 2, 1)
    ]


def test_borough_demand_share_groups_unnamed_zones_under_null(spark, tmp_path):
    rows = [
        make_trip(trip_id, pulocationid=zone)
        for trip_id, zone in enumerate([1, 1, 1, 2, 5, 3, 999, None])
    ]
    shares_df = marts.borough_demand_share(
        spark, write_data_folder(tmp_path, trips=rows, zones=ZONES)
    )
    assert to_sorted_rows(shares_df) == [
        ("North", 2, 2, 4, 0.5),
        ("South", 1, 1, 1, 0.125),
        (None, 3, 3, 3, 0.375),
    ]


def test_text_is_profiled_without_normalization(spark, tmp_path):
    rows = [
        make_trip(1, store_and_fwd_flag=flag)
        for flag in ("N", "N", "y", " N ", "", None)
    ]
    profile_df = profiling.profile_text_columns(
        spark, write_data_folder(tmp_path, trips=rows)
    )
    assert to_sorted_rows(profile_df) == [("store_and_fwd_flag", 5, 1, 1, 3, "", "y")]


def test_outliers_are_detected_per_trip_type_cluster(spark, tmp_path):
    rows = [
        make_trip(
            trip_id,
            seconds=100 * scale,
            trip_distance=float(scale),
            fare_amount=fare * scale,
        )
        for scale in (1, 4, 16, 64)
        for trip_id, fare in enumerate([4.0, 4.0, 4.25, 4.25, 5.0])
    ]
    result_df = fares.outliers_by_learned_type(
        spark, write_data_folder(tmp_path, trips=rows)
    )
    assert to_sorted_rows(result_df) == [
        (1, 5, 4, 4.25, 1),
        (2, 5, 16, 17, 1),
        (3, 5, 64, 68, 1),
        (4, 5, 256, 272, 1),
    ]


def test_fare_model_fits_rare_rate_code_and_uses_global_fit_for_unseen_code(
    spark, tmp_path
):
    def make_priced_trip(trip_id, miles, code, fare, **overrides):
        seconds = 300 + 60 * (trip_id % 7)
        return make_trip(
            trip_id,
            seconds=seconds,
            trip_distance=miles,
            ratecodeid=code,
            fare_amount=fare,
            **overrides,
        )

    metered = [
        make_priced_trip(trip_id, 1.0 + trip_id % 10, 1, 6.0 + 3 * (trip_id % 10))
        for trip_id in range(300)
    ]
    flat_rate = [
        make_priced_trip(trip_id, miles, 17, 90.0)
        for trip_id, miles in enumerate([3.0, 8.0, 5.0])
    ]
    holdout = [
        make_priced_trip(1, 5.0, code, fare, file_month=FEBRUARY)
        for code, fare in [(1, 18.0), (17, 90.0), (23, 19.0)]
    ]
    scored = fares.fare_residual_outliers(
        spark, write_data_folder(tmp_path, trips=metered + flat_rate + holdout)
    ).collect()
    assert len(scored) == 3
    assert all(
        row.expected_fare == pytest.approx(row.fare_amount, rel=0.05) for row in scored
    )
