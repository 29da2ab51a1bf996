"""Test the physical plan properties that determine whether a job scales to much larger data."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.samples import create_df, make_trip
from tripstrata.operators import merge
from tripstrata.operators.dedup import get_latest_per_key
from tripstrata.operators.joins import broadcast_if_small, enrich
from tripstrata.operators.merge import listed, semi_join
from tripstrata.operators.outliers import Fences
from tripstrata.operators.profiling import count_values, quantile_profile
from tripstrata.plans.silver import read_date_range
from tripstrata.plans.trip_tables import TripTables
from tripstrata.queries import cleaning, fares, marts, profiling
from tripstrata.sources.datasets import read_dataset
from tripstrata.streaming.trip_layers import find_previously_saved_trips
from tripstrata.trips.cleaning import clean_trips
from tripstrata.trips.fares import filter_fare_outliers
from tripstrata.trips.marts import compute_mart_totals


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def trips(spark, awkward_data):
    return read_dataset(spark, awkward_data, "trips")


def find_plan_line(plan_text, prefix):
    return next(line for line in plan_text.splitlines() if line.startswith(prefix))


def count_shuffles(plan_text):
    return plan_text.count(") Exchange\n")


def test_cleaning_pushes_down_filters_and_shuffles_once_after_partial_dedup(
    plan, trips
):
    plan_text = plan(clean_trips(trips))
    assert "LessThan(fare_amount,500.0)" in find_plan_line(plan_text, "PushedFilters")
    assert "GreaterThan(trip_distance,0.0)" in find_plan_line(
        plan_text, "PushedFilters"
    )
    assert count_shuffles(plan_text) == 1
    assert plan_text.index(") HashAggregate") < plan_text.index(") Exchange")


def test_all_marts_share_one_scan_of_four_columns(plan, trips):
    plan_text = plan(compute_mart_totals(trips))
    assert (plan_text.count(") Scan parquet"), count_shuffles(plan_text)) == (1, 1)
    assert find_plan_line(plan_text, "ReadSchema").count(",") == 3


def test_iqr_bounds_are_pushed_down(plan, trips):
    plan_text = plan(filter_fare_outliers(trips, Fences(100, 10.0, 20.0)))
    assert "GreaterThan(fare_amount,35.0)" in find_plan_line(plan_text, "PushedFilters")
    assert count_shuffles(plan_text) == 0


def test_date_range_and_partition_list_reads_prune_partitions(spark, plan, tables):
    tables.clean.overwrite(
        clean_trips(
            create_df(spark, "trips", [make_trip(1), make_trip(2, "2024-01-20 08:00")])
        )
    )
    in_range_df = read_date_range(tables, date(2024, 1, 19), date(2024, 1, 21))
    for df in (in_range_df, tables.clean.read_partitions({"pickup_date=2024-01-20"})):
        assert find_plan_line(plan(df), "Location").endswith(
            "/trips_clean/pickup_date=2024-01-20]"
        )


def test_latest_per_key_uses_partial_aggregation_instead_of_window(plan, trips):
    plan_text = plan(get_latest_per_key(trips, ["trip_id"], ["file_month"]))
    assert "partial_max_by" in plan_text
    assert "Window" not in plan_text


def test_lookup_is_broadcast_only_if_measured_size_is_within_limit(spark, plan):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(100).toDF("key")
    lookup_df = session.range(10).withColumn("name", F.repeat(F.lit("x"), 100))
    broadcast_join_df, shuffle_join_df = (
        enrich(df, broadcast_if_small(lookup_df, limit), "key", "id", {"name": "name"})
        for limit in (2000, 1000)
    )
    assert "BroadcastHashJoin" in plan(broadcast_join_df)
    assert "Broadcast" not in plan(shuffle_join_df)
    assert_same_rows(broadcast_join_df, shuffle_join_df)


def test_shuffle_join_splits_skewed_key_even_before_aggregation(spark, plan):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    skewed_df = session.range(30_000, numPartitions=4).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    count_df = (
        semi_join(skewed_df, session.range(3).toDF("key")).distinct().groupBy().count()
    )
    assert count_df.collect() == [(10_002,)]
    assert "skew=true" in plan(count_df)


def test_micro_batch_ids_are_deduplicated_before_shuffle_join(lake, trips, monkeypatch):
    monkeypatch.setattr(merge, "broadcast_if_small", lambda df, size: df.hint("merge"))
    table = TripTables(lake, streamed=True).clean
    table.append_batch(clean_trips(trips), 0)
    plan_text = (
        find_previously_saved_trips(table, trips, 1)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Broadcast" not in plan_text
    last_shuffle_input = plan_text.rpartition("Exchange")[2]
    assert "HashAggregate(keys=[trip_id" in last_shuffle_input
    assert "FileScan" in last_shuffle_input


def test_key_list_min_and_max_are_pushed_down(spark, plan, trips):
    matched_df = listed(
        create_df(spark, "trip_id bigint", [(20,), (22,), (None,)])
    ).chosen(trips)
    assert (
        "GreaterThanOrEqual(trip_id,20),LessThanOrEqual(trip_id,22)"
        in find_plan_line(plan(matched_df), "PushedFilters")
    )
    assert matched_df.count() == 2


def test_quantile_profile_does_not_shuffle_input_to_single_partition(plan, trips):
    count_plan = plan(count_values(trips, ["fare_amount"]))
    assert "hashpartitioning(measure" in count_plan
    assert "SinglePartition" not in count_plan
    profile_df = quantile_profile(
        trips, ["fare_amount", "trip_distance"], {"median": 0.5}
    )
    assert "/trips.parquet" not in plan(profile_df)
    assert trips.sparkSession.read.parquet(*profile_df.inputFiles()).count() == 2


def test_top_zones_avoids_full_sort(spark, plan, awkward_data):
    assert "TakeOrderedAndProject" in plan(marts.top_zones(spark, awkward_data))


@pytest.mark.parametrize(
    "query",
    [
        profiling.profile_null_counts,
        profiling.profile_column_statistics,
        profiling.profile_cardinality_approx,
        profiling.rule_impact,
        profiling.partition_key_candidates,
        cleaning.quality_summary,
        cleaning.compare_rule_sets,
        marts.peak_hours,
        marts.distance_bucket_support,
        marts.airport_share_by_hour,
        marts.unmatched_zone_audit,
        fares.fare_model_fit,
    ],
)
def test_reports_scan_trips_once_without_python_udfs_or_cross_joins(
    spark, plan, awkward_data, query
):
    plan_text = plan(query(spark, awkward_data))
    assert plan_text.count("/trips.parquet]") == 1
    assert not any(
        operator in plan_text
        for operator in ("Python", "CartesianProduct", "NestedLoop")
    )


@pytest.mark.parametrize(
    ("query", "column", "descending"),
    [
        (marts.gold_trips_by_hour, "pickup_hour", False),
        (marts.gold_fare_by_distance, "distance_bucket", False),
        (marts.gold_demand_by_zone, "total_trips", True),
        (cleaning.rejection_breakdown, "count", True),
    ],
)
def test_results_are_sorted_on_read(spark, awkward_data, query, column, descending):
    values = [row[column] for row in query(spark, awkward_data).collect()]
    assert values == sorted(values, reverse=descending)
