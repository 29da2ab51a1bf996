"""Test exact deduplication against Python and SQL reference implementations, and verify the hash index structure."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

import duckdb
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    by_id,
    create_documents_df,
)
from tripstrata.llm import queries, queries_sql
from tripstrata.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[
            sha256(re.sub("[\x20\x09-\x0d]+", " ", text or "").encode()).hexdigest()
        ].append(doc_id)
    keep_ids = {digest: min(ids, key=by_id) for digest, ids in groups.items()}
    return Counter(
        (n, keep_ids[key], len(ids), n == keep_ids[key], key)
        for key, ids in groups.items()
        for n in ids
    )


@pytest.mark.parametrize("key_bits", [60, 2])
def test_edge_case_rows_with_and_without_key_collisions(spark, key_bits):
    result_df = find_exact_duplicates(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS),
        bucket_capacity=2,
        key_bits=key_bits,
    )
    assert collect_row_counts(result_df, *RESULT_COLUMNS) == reference_duplicate_groups(
        EDGE_CASE_DOCUMENTS
    )


def test_splits_only_overflowing_buckets_and_indexes_hot_key_once(spark, tmp_path):
    rows = [(n, f"text {n}") for n in range(300)] + [
        (n, "the same" + " " * (1 + n % 2)) for n in range(300, 2800)
    ]
    result_df = find_exact_duplicates(
        create_documents_df(spark, rows), str(tmp_path), bucket_capacity=8, key_bits=10
    )
    assert collect_row_counts(result_df, *RESULT_COLUMNS) == reference_duplicate_groups(
        rows
    )

    directory, entries = (
        spark.read.parquet(str(tmp_path / name)).collect()
        for name in ("directory", "buckets")
    )
    global_depth = max(slot.local_depth for slot in directory)
    keys = {entry.key for entry in entries}
    assert sorted(slot.slot for slot in directory) == list(range(2**global_depth))
    assert min(slot.local_depth for slot in directory) < global_depth

    def count_keys_with_prefix(bucket, prefix_bits):
        return sum(
            key >> 10 - prefix_bits == bucket >> 10 - prefix_bits for key in keys
        )

    for slot in directory:
        assert (
            count_keys_with_prefix(slot.bucket, slot.local_depth)
            <= 8
            < count_keys_with_prefix(slot.bucket, slot.local_depth - 1)
        )
    bucket_by_slot = {slot.slot: slot.bucket for slot in directory}
    assert all(
        entry.bucket == bucket_by_slot[entry.key >> 10 - global_depth]
        for entry in entries
    )
    assert (
        len({(entry.key, entry.link) for entry in entries})
        == len(entries)
        == 301
        > len(keys)
    )


def test_deduplication_keeps_one_row_per_text_with_all_columns(spark):
    docs_df = create_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, (30, "a  b"), (30, "a\tb")]
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df, "doc_id") == Counter(
        [(1,), (3,), (4,), (5,), (6,), (7,), (7,), (-9,), (None,), (30,)]
    )


def test_empty_table(spark):
    assert (
        find_exact_duplicates(create_documents_df(spark, [])).count()
        == drop_exact_duplicates(create_documents_df(spark, [])).count()
        == 0
    )


def test_query_matches_sql(spark, generated_data, without_python_tasks):
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW documents AS FROM '{generated_data}/documents.parquet'"
    )
    expected = Counter(connection.sql(queries_sql.EXACT_DUPLICATES).fetchall())
    assert (
        collect_row_counts(queries.exact_dedup(spark, generated_data), *RESULT_COLUMNS)
        == expected
    )
