"""Test the tables and reports that batch jobs produce, beyond their query results."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.comparing import connect_duckdb, to_sorted_rows
from tests.lakes import assert_silver_matches_full_refresh
from tests.samples import FEBRUARY, ZONES, create_df, make_trip, make_update
from tripstrata.operators.validation import ValidationError
from tripstrata.plans import bronze, gold, silver
from tripstrata.plans.quality_report import render_markdown
from tripstrata.plans.refresh import IncrementalMarts, recompute_fences_by_month
from tripstrata.queries.profiling import data_quality_report
from tripstrata.queries.shared_sql import LAYERS
from tripstrata.sources import files
from tripstrata.sources.datasets import read_dataset
from tripstrata.sources.scratch import stage
from tripstrata.sources.snapshots import Load
from tripstrata.trips.cleaning import PER_FILE_DEDUP_IGNORE_COLUMNS, clean_trips
from tripstrata.trips.marts import BY_HOUR, BY_ZONE


@pytest.fixture(scope="module")
def duck(awkward_data):
    with connect_duckdb(awkward_data) as connection:
        yield connection


def test_quality_report_has_all_sections_and_correct_metrics(spark, awkward_data, duck):
    report_df = stage(data_quality_report(spark, awkward_data))
    metrics = {
        (row.section, row.item, row.metric): row.value for row in report_df.collect()
    }
    from_clauses = {
        ("source_profile", "all", "row_count"): "trips",
        ("nulls", "all", "fare_amount"): "trips WHERE fare_amount IS NULL",
        (
            "anomalies",
            "duration > 3h",
            "affected_rows",
        ): "typed WHERE trip_duration_min > 180",
        ("rule_history", "4", "retained_rows"): "clean WHERE fare_amount > 1",
        ("cleaning_result", "all", "rejected_rows"): "rejected",
        (
            "rejections",
            "fare_amount <= 0",
            "rejected_rows",
        ): "trips WHERE fare_amount <= 0",
        ("thin_buckets", "99", "total_trips"): "clean WHERE trip_distance >= 99",
        ("outliers", "all", "outlier_trips"): "outliers",
    }
    for key, from_clause in from_clauses.items():
        assert [(metrics[key],)] == duck.sql(
            f"WITH {LAYERS} SELECT count(*) FROM {from_clause}"
        ).fetchall()
    markdown = render_markdown(report_df)
    assert markdown.count("\n## ") == len(from_clauses)
    assert "| all | min_pickup | 1969-12-31 23:59:59.5 |" in markdown


def test_loads_published_files_without_preprocessing(spark, tables):
    """Published files have mixed-case column names and no `trip_id` or `file_month` column."""
    trips_df = create_df(
        spark, "trips", [make_trip(1), make_trip(1), make_trip(2, fare_amount=0.0)]
    ).drop("trip_id", "file_month")
    for name in ("january", "february"):
        published_df = trips_df.withColumnRenamed(
            "pulocationid", "PULocationID"
        ).coalesce(1)
        published_df.write.parquet(f"{tables.trips_landing}/{name}.parquet")
    bronze.land_zones(tables, create_df(spark, "zones", ZONES))
    assert bronze.build_bronze(tables) == (6, 6)
    report = silver.build_silver(
        tables, tables.raw.read(), ignore=PER_FILE_DEDUP_IGNORE_COLUMNS
    )
    assert report == silver.SilverReport(6, 2, {"fare_amount <= 0": 2})
    assert (report.rejected_rows, report.retained_pct) == (2, 33.33)
    assert gold.build_gold(tables).outlier_rows == 0
    assert to_sorted_rows(
        tables.marts[BY_ZONE].read().select("pulocationid", "borough", "total_trips")
    ) == [(1, "North", 2)]


def test_task_retries_do_not_lose_or_duplicate_rows(spark, tables, generated_data):
    def fail_on_first_attempt(pickup_ts):
        if (
            TaskContext.get().attemptNumber() == 0
            and pickup_ts is not None
            and (pickup_ts.month, pickup_ts.day) == (3, 15)
        ):
            raise RuntimeError("executor lost")
        return True

    raw_df = read_dataset(spark, generated_data, "trips")
    flaky_df = raw_df.filter(
        F.udf(fail_on_first_attempt, "boolean").asNondeterministic()(
            "tpep_pickup_datetime"
        )
    )
    silver.write_silver(tables, flaky_df)
    assert_silver_matches_full_refresh(tables, raw_df)


def test_incremental_marts_skip_loaded_months_and_drop_empty_groups(spark, tables):
    trips_df = create_df(
        spark,
        "trips",
        [make_trip(1), make_trip(2, "2024-02-01 09:00", file_month=FEBRUARY)],
    )
    months = bronze.land_trips(tables, trips_df)
    assert [
        IncrementalMarts(tables).add_month(month) for month in [*months, months[0]]
    ] == [True, True, False]
    updates_df = create_df(
        spark,
        "trip_updates",
        [make_update(1, make_trip(1, "2024-01-15 09:30", fare_amount=13.0))],
    )
    IncrementalMarts(tables).correct(trips_df, updates_df, Load("corrections"))
    assert to_sorted_rows(tables.marts[BY_HOUR].read()) == [(9, 2, 12.5)]


def test_new_fares_change_outlier_status_of_earlier_trips(spark, tables):
    january_trips = [
        make_trip(i, fare_amount=fare)
        for i, fare in enumerate([10.0, 10.0, 10.0, 10.0, 30.0])
    ]
    february_trips = [
        make_trip(10 + i, fare_amount=fare, file_month=FEBRUARY)
        for i, fare in enumerate([25.0, 28.0, 90.0])
    ]
    history = recompute_fences_by_month(
        tables, clean_trips(create_df(spark, "trips", january_trips + february_trips))
    )
    assert [(month.outlier_trips, month.changed_trips) for month in history] == [
        (1, 0),
        (1, 1),
    ]
    assert to_sorted_rows(tables.outliers.read().select("trip_id")) == [(12,)]
    assert gold.read_saved_fences(tables) == history[-1].fences
