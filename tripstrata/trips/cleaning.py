"""Trip validation, deduplication and derived columns."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.quoting import quote_identifiers
from tripstrata.functions.times import as_utc, seconds_between
from tripstrata.operators.dedup import (
    COPY_COUNT_COLUMN,
    deduplicate_with_counts,
    split_and_count_duplicates,
    deduplicate,
    split_unique_rows,
    get_new_rows,
)
from tripstrata.operators.rules import (
    Rule,
    add_rule_flags,
    filter_valid,
    quarantine,
    not_null_rules,
    filter_undecided,
)
from tripstrata.sources.landing import LINEAGE_COLUMNS

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
DERIVED_COLUMNS = ("pickup_ts", "dropoff_ts", "pickup_date", "trip_duration_min")
# Persisted clean trips also record how many raw rows they represent and which correction produced them.
BOOKKEEPING_COLUMNS = (COPY_COUNT_COLUMN, "update_id")
IS_DUPLICATE = "_is_repeat"

# A valid trip's fare, distance (miles) and duration (minutes) are strictly between 0 and these caps.
CAPS = {"fare_amount": 500, "trip_distance": 100, "trip_duration_min": 180}

# In priority order. A rule's condition, such as 'fare_amount >= 500', is also its rejection reason.
CLEANING_RULES = tuple(
    Rule.against(f"{measure} {bound}")
    for measure, cap in CAPS.items()
    for bound in ("<= 0", f">= {cap}")
)

# Like CLEANING_RULES, but rows with a null measure are quarantined instead of dropped.
STRICT_RULES = (*CLEANING_RULES, *not_null_rules(CAPS))

# Columns to ignore when deduplicating per file, so a trip present in two landed files counts in both.
PER_FILE_DEDUP_IGNORE_COLUMNS = ("_ingested_at", "_source")

# Distinct trips rarely match on all of these columns.
_DISTINGUISHING_COLUMNS = ("trip_id", PICKUP, DROPOFF, "trip_distance", "fare_amount")

# Missing data in secondary columns flags a trip as incomplete without invalidating it.
INCOMPLETE_FLAGS = (
    Rule("passengers_missing", "passenger_count IS NULL"),
    Rule("passengers_zero", "passenger_count = 0"),
    Rule("rate_code_unknown", "ratecodeid = 99"),
)


def with_trip_times(trips: DataFrame) -> DataFrame:
    """Add UTC pickup and dropoff timestamps, the pickup date and the signed duration in fractional minutes."""
    derived = [
        as_utc(PICKUP),
        as_utc(DROPOFF),
        F.to_date(PICKUP),
        seconds_between(PICKUP, DROPOFF) / 60,
    ]
    return trips.withColumns(dict(zip(DERIVED_COLUMNS, derived)))


def source_columns(trips: DataFrame) -> list[str]:
    """Return the source column names, excluding lineage, bookkeeping and derived columns."""
    return [
        name
        for name in trips.columns
        if name not in LINEAGE_COLUMNS + BOOKKEEPING_COLUMNS + DERIVED_COLUMNS
    ]


def valid_trips(raw: DataFrame, rules: Sequence[Rule] = CLEANING_RULES) -> DataFrame:
    """Return the rows that pass every rule, including duplicates, without derived columns."""
    return filter_valid(with_trip_times(raw), rules).drop(*DERIVED_COLUMNS)


def clean_trips(
    raw: DataFrame,
    rules: Sequence[Rule] = CLEANING_RULES,
    ignore: Collection[str] = LINEAGE_COLUMNS,
) -> DataFrame:
    """Return deduplicated valid rows with derived columns. Columns not used by any rule pass through.

    Duplicates may differ in the `ignore` columns, so by default it does not matter how the rows were
    split into files. Invalid rows are filtered out before the shuffle and derived columns are added after it.
    """
    return with_trip_times(deduplicate(valid_trips(raw, rules), ignore))


def rejected_trips(raw: DataFrame, rules: Sequence[Rule] = CLEANING_RULES) -> DataFrame:
    """Return the rows that violate a rule, including duplicates, with derived columns and the first violated rule."""
    return quarantine(with_trip_times(raw), rules)


def counted_trips(
    raw: DataFrame, ignore: Collection[str] = LINEAGE_COLUMNS
) -> DataFrame:
    """Deduplicate rows without validating them, adding occurrence counts and derived columns."""
    return with_trip_times(deduplicate_with_counts(raw, ignore))


class SilverRows(NamedTuple):
    """Silver-layer outputs that together account for every raw row.

    `clean` holds each valid trip once, with its occurrence count in `_copies`. `set_aside` holds rows that
    cannot be validated because of a null, plus any duplicates that arrived after their trip was persisted
    (flagged `_is_repeat`).
    """

    clean: DataFrame
    rejected: DataFrame
    set_aside: DataFrame


def split_trips(
    raw: DataFrame,
    rules: Sequence[Rule] = CLEANING_RULES,
    ignore: Collection[str] = LINEAGE_COLUMNS,
) -> SilverRows:
    """Split raw rows into `clean`, `rejected` and `set_aside`. Duplicates are counted and removed in one shuffle."""
    metadata_columns = {
        COPY_COUNT_COLUMN: F.lit(1).cast("bigint"),
        IS_DUPLICATE: F.lit(False),
    }
    set_aside = filter_undecided(with_trip_times(raw), rules).withColumns(
        metadata_columns
    )
    return SilverRows(
        counted_trips(valid_trips(raw, rules), ignore),
        rejected_trips(raw, rules),
        set_aside,
    )


def split_clean_trips_by_shuffle(
    raw: DataFrame,
    rules: Sequence[Rule] = CLEANING_RULES,
    ignore: Collection[str] = LINEAGE_COLUMNS,
) -> tuple[DataFrame, DataFrame]:
    """Return the clean rows of `split_trips` in two parts: unique trips that skip the shuffle, and the rest."""
    key_columns = [name for name in _DISTINGUISHING_COLUMNS if name in raw.columns]
    unique, deduplicated = split_and_count_duplicates(
        valid_trips(raw, rules), key_columns, ignore
    )
    return with_trip_times(unique), with_trip_times(deduplicated)


def filter_new_trips(valid: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Return the distinct trips that are not in `existing`, ignoring lineage columns.

    A variant of `get_new_rows` for large inputs: full rows are shuffled only for duplicate candidates.
    """
    unique, candidates = split_unique_rows(valid, _DISTINGUISHING_COLUMNS, existing)
    return unique.unionByName(get_new_rows(candidates, existing, LINEAGE_COLUMNS))


def flag_incomplete(trips: DataFrame) -> DataFrame:
    """Add flags for a null or zero passenger count and an unknown rate code, plus an overall `incomplete` flag."""
    return add_rule_flags(trips, INCOMPLETE_FLAGS, any_flag="incomplete")


def deduplicate_across_files(valid: DataFrame) -> DataFrame:
    """Deduplicate trip records across monthly files.

    Each record keeps its earliest `file_month`. `copies` counts its occurrences and `files` the months
    it appears in.
    """
    dedup_columns = quote_identifiers(
        name for name in source_columns(valid) if name != "file_month"
    )
    # The set of months is small, and unlike count(DISTINCT), collect_set avoids a second shuffle of full rows.
    return valid.groupBy(*dedup_columns).agg(
        F.min("file_month").alias("file_month"),
        F.count("*").alias("copies"),
        F.size(F.collect_set("file_month")).cast("bigint").alias("files"),
    )
