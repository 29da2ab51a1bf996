"""Test sequence packing against the sum-of-squares heuristic's definition and with document round trips."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    checksum,
    create_documents_df,
    create_df,
    packed,
    reference_token_ids,
)
from tripstrata.llm import queries
from tripstrata.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    pack_sum_of_squares,
)


def reference_pieces(documents, capacity, digest_fn):
    pieces = Counter()
    for doc_id, text in documents:
        token_ids = reference_token_ids(text, 2)
        end_offsets = range(len(token_ids), 0, -capacity)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            pieces[
                doc_id, piece_index, start, end - start, digest_fn(token_ids[start:end])
            ] += 1
    return pieces


def get_sequence_lengths(rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    gaps = {}
    for item, (length, assigned_bin, offset) in enumerate(
        zip(lengths, *pack_sum_of_squares(np.array(lengths, int), 12))
    ):
        candidates = {
            bin_id: gaps | {bin_id: gap - length}
            for bin_id, gap in (gaps | {item: 12}).items()
            if gap >= length
        }
        assert sum_of_squares(candidates[assigned_bin]) == min(
            map(sum_of_squares, candidates.values())
        )
        assert offset == 12 - gaps.get(assigned_bin, 12)
        gaps = candidates[assigned_bin]


def test_edge_case_rows_round_trip(spark, tokenizer):
    documents = [
        *EDGE_CASE_DOCUMENTS,
        *((100 + size, " a" * size) for size in (254, 255, 256, 511)),
    ]
    packed_df = pack_pieces(
        split_into_pieces(create_documents_df(spark, documents), tokenizer, 256, 2), 256
    )
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert get_sequence_lengths(rows, 256) == {
        sequence_id: sequence.n_tokens for sequence_id, sequence in sequences.items()
    }
    actual = Counter(
        (*row[:4], sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length])
        for row in rows
    )
    assert actual == reference_pieces(documents, 256, packed)


def test_parallel_packing_is_dense_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    lengths = [34 if n % 3 == 0 else rng.randint(1, 64) for n in range(6000)]
    piece_rows = [(n, 0, length) for n, length in enumerate([*lengths, None, 0, 101])]
    pieces_df = create_df(spark, piece_rows, "doc_id long, piece int, length long")
    rows, repartitioned_rows = (
        pack_pieces(input_df, 100, lane_pieces=1500).orderBy("doc_id").collect()
        for input_df in (pieces_df, pieces_df.repartition(5))
    )
    assert rows == repartitioned_rows
    assert [row.sequence_id for row in rows[-3:]] == [None] * 3
    assert len(get_sequence_lengths(rows[:-3], 100)) <= 1.02 * sum(lengths) / 100


def test_invalid_utf8_bytes_become_replacement_characters(spark, tokenizer):
    # The text is intentionally invalid UTF-8.
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(x'61ff62' AS STRING) AS text")
    assert split_into_pieces(malformed_df, tokenizer, 8, 2).first().ids == packed(
        reference_token_ids("a\ufffdb", 2)
    )


def test_empty_table(spark, tokenizer):
    assert (
        assemble_sequences(
            pack_pieces(
                split_into_pieces(create_documents_df(spark, []), tokenizer, 8, 2), 8
            )
        ).count()
        == 0
    )


def test_query_packs_all_tokens_with_high_utilization(
    spark, generated_data, generated_texts
):
    rows = queries.sequence_packing(spark, generated_data).collect()
    assert Counter(row[:5] for row in rows) == reference_pieces(
        generated_texts.items(), 1024, checksum
    )
    sequence_lengths = get_sequence_lengths(rows, 1024)
    assert len(sequence_lengths) <= 1.02 * sequence_lengths.total() / 1024
