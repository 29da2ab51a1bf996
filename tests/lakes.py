"""Helpers for populating a test lakehouse and comparing its tables with a full refresh."""

from __future__ import annotations

from uuid import uuid4

from tests.comparing import assert_same_rows
from tests.samples import ZONES, create_df
from tripstrata.plans import bronze
from tripstrata.sources.landing import delivery_folder
from tripstrata.trips.cleaning import CLEANING_RULES, clean_trips, rejected_trips
from tripstrata.trips.marts import compute_mart_totals, format_mart, union_marts


def land_trips_and_zones(tables, trips_df):
    bronze.land_trips(tables, trips_df)
    bronze.land_zones(tables, create_df(tables.spark, "zones", ZONES))


def land_messages(tables, source, records):
    """Write the messages to the landing zone as a new delivery and return its directory."""
    delivery_dir = delivery_folder(tables.lake.landing(source), uuid4().hex)
    create_df(tables.spark, source, records).coalesce(1).write.parquet(delivery_dir)
    return delivery_dir


def assert_silver_matches_full_refresh(tables, raw_df, rules=CLEANING_RULES):
    for table, expected_df in [
        (tables.clean, clean_trips(raw_df, rules)),
        (tables.rejected, rejected_trips(raw_df, rules)),
    ]:
        assert_same_rows(table.read().select(expected_df.columns), expected_df)


def assert_marts_match_records(tables, records, rules=CLEANING_RULES):
    totals_df = compute_mart_totals(
        clean_trips(create_df(tables.spark, "trips", records), rules)
    )
    zones_df = create_df(tables.spark, "zones", ZONES)
    expected_df = union_marts(
        {mart: format_mart(totals_df, mart, zones_df) for mart in tables.marts}
    )
    assert_same_rows(tables.read_marts(), expected_df)


def assert_matches_full_refresh(tables, records, rules=CLEANING_RULES):
    assert_silver_matches_full_refresh(
        tables, create_df(tables.spark, "trips", records), rules
    )
    assert_marts_match_records(tables, records, rules)
