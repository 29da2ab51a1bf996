"""Test the deduplication, join, merge, profiling and validation operators on non-trip data."""

from math import inf, nan

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, to_sorted_rows
from tests.samples import create_df
from tripstrata.operators import dedup, joins, merge, profiling, validation


def test_dedup_matches_nulls_and_nans_and_compares_strings_exactly(spark):
    df = create_df(
        spark,
        "label string, value double",
        [("a", nan), ("a", nan), ("a ", nan), (None, None), (None, None)],
    )
    assert dict(
        dedup.deduplicate_with_counts(df)
        .select("label", dedup.COPY_COUNT_COLUMN)
        .collect()
    ) == {"a": 2, "a ": 1, None: 2}
    assert_same_rows(dedup.restore_duplicates(dedup.deduplicate_with_counts(df)), df)


def test_dedup_takes_ignored_columns_from_same_row(spark):
    df = create_df(
        spark,
        "id int, file string, loaded int",
        [(1, "b", 1), (1, "a", 2), (2, "c", 3)],
    )
    assert to_sorted_rows(dedup.deduplicate(df, ignore=["file", "loaded"])) == [
        (1, "a", 2),
        (2, "c", 3),
    ]


def test_restore_duplicates_distributes_large_copy_count_across_tasks(spark):
    restored_df = dedup.restore_duplicates(
        create_df(
            spark, f"id int, {dedup.COPY_COUNT_COLUMN} bigint", [(1, 450_001), (2, 0)]
        )
    )
    partition_counts = dict(
        restored_df.groupBy(F.spark_partition_id()).count().collect()
    )
    assert sum(partition_counts.values()) == 450_001
    assert len(partition_counts) > 1


def test_get_new_rows_excludes_existing_rows_and_duplicates(spark):
    df = create_df(spark, "id int", [(1,), (2,), (2,), (None,)])
    existing_df = create_df(spark, "id int", [(1,), (None,), (3,)])
    assert to_sorted_rows(dedup.get_new_rows(df, existing_df)) == [(2,)]


def test_upsert_replaces_all_rows_for_key_and_is_idempotent(spark):
    target_df = create_df(
        spark,
        "id int, value string",
        [(1, "old"), (1, "older"), (2, "kept"), (2, "kept")],
    )
    updates_df = create_df(
        spark,
        "id int, value string, version int",
        [(1, None, 2), (1, "stale", 1), (3, "new", 1)],
    )
    merged_df = merge.upsert(target_df, updates_df, ["id"], ["version"])
    assert to_sorted_rows(merged_df) == [
        (1, None),
        (2, "kept"),
        (2, "kept"),
        (3, "new"),
    ]
    assert_same_rows(
        merge.upsert(merged_df, updates_df, ["id"], ["version"]), merged_df
    )


def test_enrich_keeps_all_rows_and_require_unique_rejects_duplicate_keys(spark):
    df = create_df(spark, "key int", [(1,), (2,), (None,)])
    lookup_df = create_df(
        spark, "id int, name string", [(1, "one"), (1, "uno"), (None, "nobody")]
    )
    enriched_df = joins.enrich(df, lookup_df, "key", "id", {"label": "name"})
    assert to_sorted_rows(enriched_df) == [
        (1, "one"),
        (1, "uno"),
        (2, None),
        (None, None),
    ]
    with pytest.raises(validation.ValidationError, match="'id': 1"):
        validation.require_unique(lookup_df, "id")
    validation.require_unique(lookup_df, "id", "name")


def test_profile_counts_nulls_and_non_finite_values_separately(spark):
    df = create_df(
        spark,
        "`a.b` double, note string",
        [(1.0, ""), (3.0, " x"), (nan, None), (inf, "y"), (None, " ")],
    )
    profile = profiling.profile(df, preview_rows=2)
    assert to_sorted_rows(profile.summary) == [(5, 2)]
    assert to_sorted_rows(profile.column_types) == [
        ("a.b", "double"),
        ("note", "string"),
    ]
    assert to_sorted_rows(profile.null_counts) == [(1, 1)]
    assert to_sorted_rows(profile.statistics) == [
        ("a.b", 2, 2, 2.0, pytest.approx(2**0.5), 1.0, 3.0)
    ]
    assert profile.preview.count() == 2
    assert to_sorted_rows(profiling.text_statistics(df)) == [
        ("note", 4, 2, 1, 2, "", "y")
    ]


def test_statistics_are_empty_without_columns_of_matching_type(spark):
    assert (
        profiling.column_statistics(create_df(spark, "note string", [("a",)])).count()
        == 0
    )
    assert profiling.text_statistics(create_df(spark, "id int", [(1,)])).count() == 0


def test_row_count_validation_reports_all_mismatches_and_missing_tables(spark):
    dfs_by_table = {"right": spark.range(3), "short": spark.range(0)}
    comparison_df = validation.compare_row_counts(
        dfs_by_table, {"short": 1, "right": 3, "absent": 0}
    )
    assert to_sorted_rows(comparison_df) == [
        ("absent", 0, None, False),
        ("right", 3, 3, True),
        ("short", 1, 0, False),
    ]
    with pytest.raises(
        validation.ValidationError,
        match="short: expected 1, found 0; absent: expected 0, found None",
    ):
        validation.require_row_counts(comparison_df)


def test_checksum_ignores_row_order_but_not_duplicates_or_null_position(spark):
    rows_by_table = {
        "original": [(1, None), (2, 2), (2, 2)],
        "reordered": [(2, 2), (1, None), (2, 2)],
        "other_repeats": [(1, None), (1, None), (2, 2)],
        "null_moved": [(None, 1), (2, 2), (2, 2)],
    }
    checksums_df = validation.checksums(
        {
            name: create_df(spark, "a int, b int", rows)
            for name, rows in rows_by_table.items()
        }
    )
    checksums = dict(checksums_df.select("table_name", "checksum").collect())
    assert checksums["original"] == checksums["reordered"]
    assert len(set(checksums.values())) == 3
