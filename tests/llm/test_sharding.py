"""Test shard assignment against a greedy reference that assigns one group at a time."""

from __future__ import annotations

import heapq
import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    create_documents_df,
    create_df,
)
from tripstrata.llm import queries
from tripstrata.llm.sharding import assign_shards, shard_documents, write_shards


def assert_valid_shards(rows, group_keys, num_shards):
    group_sizes = Counter()
    for row, group_key in zip(rows, group_keys, strict=True):
        group_sizes[group_key] += row.size or 0
    shard_loads = [(0, shard) for shard in range(num_shards)]
    for group_size in sorted(group_sizes.values(), reverse=True):
        heapq.heapreplace(
            shard_loads, (shard_loads[0][0] + group_size, shard_loads[0][1])
        )
    for load, shard in shard_loads:
        shard_rows = [row for row in rows if row.shard == shard]
        assert sum(row.size or 0 for row in shard_rows) == load
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    assert len(
        {(group_key, row.shard) for row, group_key in zip(rows, group_keys)}
    ) == len(group_sizes)


@pytest.mark.parametrize("shards", [1, 7])
def test_assigns_shards_deterministically_with_tied_sizes_and_skew(spark, shards):
    rng = random.Random(shards)
    rows = [
        (n, None if n % 3 == 0 else rng.randrange(900), rng.choice([None, 1, 2, 2, 90]))
        for n in range(1500)
    ]
    input_df = create_df(spark, rows, "n long, owner long, bytes long")

    def collect_assignments(df):
        return (
            assign_shards(df, shards, F.col("owner"), F.col("bytes"), n=F.col("n"))
            .orderBy("n")
            .collect()
        )

    assignments = collect_assignments(input_df)
    assert_valid_shards(assignments, [owner for _, owner, _ in rows], shards)
    assert collect_assignments(input_df.repartition(5)) == assignments


def test_edge_case_documents_are_written_in_slot_order(spark, tmp_path):
    sharded_df = shard_documents(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS), 3, text=F.col("text")
    )
    rows = sharded_df.collect()
    expected = Counter(
        (doc_id, text, len((text or "").encode()) + 1)
        for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert collect_row_counts(sharded_df, "doc_id", "text", "size") == expected
    assert_valid_shards(rows, [row.text or "" for row in rows], 3)

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, row_count in Counter(row.shard for row in rows).items():
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(row_count))


def test_empty_table(spark):
    assert shard_documents(create_documents_df(spark, []), 8).count() == 0


def test_query_balances_bytes(spark, generated_data, generated_texts):
    rows = queries.balanced_shards(spark, generated_data).orderBy("doc_id").collect()
    assert_valid_shards(rows, list(generated_texts.values()), 8)
    expected = [
        (len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for text in generated_texts.values()
    ]
    assert [
        (row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    ] == expected
