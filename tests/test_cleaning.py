"""Test the trip cleaning rules against hand-computed expected results."""

from datetime import date, datetime
from math import inf, nan

from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, to_sorted_rows
from tests.samples import FEBRUARY, create_df, make_trip
from tripstrata.operators import accounting, dedup
from tripstrata.operators.rules import (
    REASON_COLUMN,
    Rule,
    filter_valid,
    quarantine,
    filter_undecided,
)
from tripstrata.sources.datasets import read_dataset
from tripstrata.trips import cleaning
from tripstrata.trips.cleaning import CLEANING_RULES, STRICT_RULES

CLEANING_CASES = [
    ({"fare_amount": 0.01}, "clean"),
    ({"fare_amount": 499.99}, "clean"),
    ({"trip_distance": 99.99}, "clean"),
    ({"seconds": 1}, "clean"),
    ({"seconds": 10_799}, "clean"),
    ({"passenger_count": None, "ratecodeid": 99, "pulocationid": None}, "clean"),
    ({"at": "2009-01-01 00:00"}, "clean"),
    ({"at": "2024-01-15 08:00:00.900", "seconds": 0.2}, "clean"),
    ({"at": "2024-01-15 08:00:00.100", "seconds": 0.8}, "trip_duration_min <= 0"),
    ({"fare_amount": 0.0}, "fare_amount <= 0"),
    ({"fare_amount": -inf}, "fare_amount <= 0"),
    ({"fare_amount": 500.0}, "fare_amount >= 500"),
    ({"fare_amount": nan}, "fare_amount >= 500"),
    ({"trip_distance": 0.0}, "trip_distance <= 0"),
    ({"trip_distance": 100.0}, "trip_distance >= 100"),
    ({"seconds": 0}, "trip_duration_min <= 0"),
    ({"seconds": 10_800}, "trip_duration_min >= 180"),
    ({"fare_amount": -1.0, "trip_distance": 0.0}, "fare_amount <= 0"),
    ({"fare_amount": None, "trip_distance": 0.0}, "trip_distance <= 0"),
    ({"fare_amount": None}, None),
    ({"seconds": None}, None),
]


def test_rules_classify_trips_as_clean_or_rejected(spark):
    raw_df = create_df(
        spark,
        "trips",
        [
            make_trip(trip_id, **overrides)
            for trip_id, (overrides, _) in enumerate(CLEANING_CASES)
        ],
    )
    clean_df = cleaning.clean_trips(raw_df).select("trip_id", F.lit("clean"))
    actual = clean_df.union(
        cleaning.rejected_trips(raw_df).select("trip_id", REASON_COLUMN)
    ).collect()
    assert sorted(actual) == [
        (trip_id, outcome)
        for trip_id, (_, outcome) in enumerate(CLEANING_CASES)
        if outcome
    ]


def test_strict_rules_report_null_column_in_rejection_reason(spark):
    raw_df = create_df(
        spark,
        "trips",
        [
            make_trip(1, fare_amount=None, trip_distance=None),
            make_trip(2, at=None),
            make_trip(3),
        ],
    )
    rejected_df = cleaning.rejected_trips(raw_df, STRICT_RULES).select(
        "trip_id", REASON_COLUMN
    )
    assert to_sorted_rows(rejected_df) == [
        (1, "fare_amount IS NULL"),
        (2, "trip_duration_min IS NULL"),
    ]


def test_timestamps_are_read_as_utc_across_dst_and_midnight(spark):
    raw_df = create_df(
        spark,
        "trips",
        [
            make_trip(1, "2024-03-10 01:50", seconds=4800),
            make_trip(2, "2024-01-15 23:55:00.250"),
        ],
    )
    result_df = cleaning.with_trip_times(raw_df)
    assert to_sorted_rows(
        result_df.select("trip_id", "pickup_ts", "pickup_date", "trip_duration_min")
    ) == [
        (1, datetime(2024, 3, 10, 1, 50), date(2024, 3, 10), 80.0),
        (2, datetime(2024, 1, 15, 23, 55, 0, 250_000), date(2024, 1, 15), 10.0),
    ]


def test_deduplicates_trips_only_within_each_monthly_file(spark):
    january_part1_df, january_part2_df, february_df = (
        create_df(spark, "trips", [row]).withColumn("_source_file", F.lit(source_file))
        for source_file, row in [
            ("january-1", make_trip(1)),
            ("january-2", make_trip(1)),
            ("february", make_trip(1, file_month=FEBRUARY)),
        ]
    )
    deduplicated_by_month_df = cleaning.clean_trips(
        january_part1_df.union(january_part2_df).union(february_df)
    )
    assert to_sorted_rows(deduplicated_by_month_df.select("_source_file")) == [
        ("february",),
        ("january-1",),
    ]
    without_month_df = (
        january_part1_df.union(january_part1_df).union(february_df).drop("file_month")
    )
    deduplicated_by_file_df = cleaning.clean_trips(
        without_month_df, ignore=cleaning.PER_FILE_DEDUP_IGNORE_COLUMNS
    )
    assert to_sorted_rows(deduplicated_by_file_df.select("_source_file")) == [
        ("february",),
        ("january-1",),
    ]
    assert cleaning.clean_trips(without_month_df).count() == 1


def test_cleaning_is_idempotent(spark, awkward_data):
    clean_df = cleaning.clean_trips(read_dataset(spark, awkward_data, "trips"))
    assert_same_rows(cleaning.clean_trips(clean_df), clean_df)


def test_rule_order_only_affects_rejection_reasons(spark, awkward_data):
    raw_df = read_dataset(spark, awkward_data, "trips")
    reversed_rules = CLEANING_RULES[::-1]
    assert_same_rows(
        cleaning.clean_trips(raw_df, reversed_rules), cleaning.clean_trips(raw_df)
    )
    assert_same_rows(
        cleaning.rejected_trips(raw_df, reversed_rules).drop(REASON_COLUMN),
        cleaning.rejected_trips(raw_df).drop(REASON_COLUMN),
    )


def test_union_of_clean_and_dropped_rows_equals_input(spark, awkward_data):
    raw_df = read_dataset(spark, awkward_data, "trips")
    dropped_df = accounting.get_dropped_rows(
        cleaning.counted_trips(raw_df), STRICT_RULES
    )
    assert_same_rows(
        dropped_df.select(raw_df.columns).union(
            cleaning.clean_trips(raw_df).select(raw_df.columns)
        ),
        raw_df,
    )


def test_rules_are_schema_agnostic(spark):
    readings_df = create_df(
        spark, "`wind speed` double", [(3.0,), (3.0,), (-1.0,), (None,)]
    )
    rules = [Rule("can't be negative", "`wind speed` < 0")]
    assert to_sorted_rows(filter_valid(readings_df, rules)) == [(3.0,), (3.0,)]
    assert to_sorted_rows(quarantine(readings_df, rules)) == [
        (-1.0, "can't be negative")
    ]
    assert to_sorted_rows(filter_undecided(readings_df, rules)) == [(None,)]
    assert to_sorted_rows(
        accounting.reconcile(dedup.deduplicate_with_counts(readings_df), rules)
    ) == [(4, 1, 1, 1, 1)]
    assert (
        filter_valid(readings_df, []).count(),
        quarantine(readings_df, []).count(),
    ) == (4, 0)
