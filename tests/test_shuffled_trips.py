"""Test that jobs shuffle trip rows only when necessary."""

from tests.costs import TRIP_COUNT, generate_trips, measured
from tests.lakes import land_trips_and_zones
from tests.samples import JANUARY
from tripstrata.operators.merge import listed
from tripstrata.operators.validation import checksums
from tripstrata.plans import bronze, silver
from tripstrata.plans.merging import replace_rows
from tripstrata.plans.repairs import reload_month
from tripstrata.sources.landing import land_delivery
from tripstrata.trips.cleaning import split_trips, with_trip_times


def assert_same_content(actual_df, expected_df):
    first, second = checksums({"saved": actual_df, "expected": expected_df}).collect()
    assert first[1:] == second[1:]


def make_trips_with_duplicates(spark):
    """Generate trips with some exact duplicates and some near-duplicates that differ only in tip amount."""
    trips_df = generate_trips(spark)
    return trips_df.union(generate_trips(spark, 30)).union(
        trips_df.filter("trip_id < 20").withColumn("tip_amount", trips_df.extra)
    )


def test_unchanged_rows_are_rewritten_without_shuffle(spark, tables):
    clean_df = with_trip_times(generate_trips(spark))
    tables.clean.overwrite(clean_df)
    with measured(spark) as metrics:
        replace_rows(
            tables.clean,
            listed(spark.range(0, TRIP_COUNT, 100).toDF("trip_id")),
            clean_df.limit(0),
        )
    assert metrics["shuffled_rows"] < TRIP_COUNT / 10
    assert_same_content(tables.clean.read(), clean_df.filter("trip_id % 100 <> 0"))

    for trip_id in (0, 100, 200):
        reinserted_df = clean_df.filter(f"trip_id = {trip_id}")
        replace_rows(
            tables.clean, listed(reinserted_df.select("trip_id")), reinserted_df
        )
    assert len(tables.clean.read().inputFiles()) == 4


def test_write_silver_shuffles_hashes_instead_of_full_rows(spark, tables):
    land_trips_and_zones(tables, make_trips_with_duplicates(spark))
    bronze.build_bronze(tables)
    with measured(spark) as metrics:
        silver.write_silver(tables, tables.raw.read())
    assert metrics["shuffled_bytes"] < 20 * TRIP_COUNT
    expected_df = split_trips(tables.raw.read()).clean
    assert tables.clean.read().dtypes == expected_df.dtypes
    assert_same_content(tables.clean.read(), expected_df)


def test_reload_month_shuffles_hashes_instead_of_full_rows(spark, tables):
    land_trips_and_zones(tables, generate_trips(spark, 50))
    bronze.build_bronze(tables)
    silver.write_silver(tables, tables.raw.read())
    land_delivery(make_trips_with_duplicates(spark), tables.trips_landing, JANUARY)
    with measured(spark) as metrics:
        reload_month(tables, JANUARY)
    assert metrics["shuffled_bytes"] < 20 * TRIP_COUNT
    assert_same_content(tables.clean.read(), split_trips(tables.raw.read()).clean)
