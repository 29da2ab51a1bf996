"""Pack documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.quoting import quote_identifiers
from tripstrata.llm.batches import (
    to_binary_column,
    lengths_to_offsets,
    small_arrow_batches,
    concat_ranges,
)
from tripstrata.llm.numbering import number_rows
from tripstrata.llm.tokenizing import BroadcastTokenizer, prepare_for_encoding
from tripstrata.sources.scratch import stage

_INT64_MAX = np.iinfo(np.int64).max


def split_into_pieces(
    docs: DataFrame, tokenizer: BroadcastTokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize `docs` (doc_id, text), append `end_id` to each, and split only those that exceed `capacity`.

    Output columns are `doc_id`, `piece` (zero-based), `start`, `length` and `ids` (little-endian 32-bit integers).
    Only a document's first piece can be shorter than `capacity`. Null or empty text yields one piece containing
    `end_id`. Duplicate rows and rows with null ids are tokenized like any other.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, offsets in tokenizer.encode(batches, end_id):
            doc_lengths = np.diff(offsets)
            piece_counts = -(-doc_lengths // capacity)
            doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            piece_lengths = np.where(
                piece_index == 0, (doc_lengths[doc_index] - 1) % capacity + 1, capacity
            )
            piece_offsets = lengths_to_offsets(piece_lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": piece_offsets[:-1] - offsets[doc_index],
                    "length": piece_lengths,
                    "ids": to_binary_column(
                        ids.astype("<u4", copy=False), piece_offsets
                    ),
                }
            )

    return prepare_for_encoding(docs).mapInArrow(
        split_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset, greedily minimizing the sum of squared open-bin counts per gap size.

    A bin's id is the index of its first item. Ties go to the smallest gap (free capacity), then to the newest bin.
    """
    bins = np.arange(len(lengths))
    offsets = np.zeros(len(lengths), np.int64)
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    # Full bins (gap == 0) and empty bins (gap == capacity) are not counted.
    gap_counts = np.zeros(capacity + 1, np.int64)
    for item in np.flatnonzero(lengths < capacity):
        length = lengths[item]
        cost_delta = 2 * (gap_counts[: capacity - length + 1] - gap_counts[length:] + 1)
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[:-1][gap_counts[length:-1] == 0] = _INT64_MAX
        new_gap = cost_delta.argmin()
        gap = new_gap + length
        if gap < capacity:
            bins[item], offsets[item] = bins_by_gap[gap].pop(), capacity - gap
            gap_counts[gap] -= 1
        if new_gap:
            bins_by_gap[new_gap].append(bins[item])
            gap_counts[new_gap] += 1
    return bins, offsets


def _pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack all items, then repack those in partially filled bins until the bin count stops decreasing."""
    bins, offsets = pack_sum_of_squares(lengths, capacity)
    while True:
        to_repack = np.flatnonzero(np.bincount(bins, lengths)[bins] < capacity)
        new_bins, new_offsets = pack_sum_of_squares(lengths[to_repack], capacity)
        if len(np.unique(new_bins)) >= len(np.unique(bins[to_repack])):
            return bins, offsets
        bins[to_repack], offsets[to_repack] = to_repack[new_bins], new_offsets


def pack_pieces(
    pieces: DataFrame, capacity: int, lane_pieces: int = 100_000
) -> DataFrame:
    """Assign each piece (doc_id, piece, length) a `sequence_id` and an `offset`, with no gaps between pieces.

    The algorithm is sequential, so pieces of each length are distributed round-robin across partitions (lanes) of
    about `lane_pieces` rows. Each lane has the corpus's length distribution and is packed independently, longest first.

    Other columns pass through; existing `sequence_id` and `offset` columns are replaced. Duplicate pieces are each
    packed. Both columns are null if the length is null or outside [1, `capacity`]. Empty input returns no rows.
    """
    row = F.struct(*quote_identifiers(pieces.drop("sequence_id", "offset").columns))
    # Materialize the generated row ids so they stay stable across task retries.
    with small_arrow_batches(pieces.sparkSession):
        staged = stage(
            pieces.select(
                row.alias("row"), F.monotonically_increasing_id().alias("serial")
            )
        )
    lengths = staged.select(
        "serial",
        "row.doc_id",
        "row.piece",
        F.col("row.length").cast("long").alias("length"),
    )
    lengths = lengths.filter(F.col("length").between(1, capacity))
    num_lanes = max(1, -(-lengths.count() // lane_pieces))
    ranked = number_rows(
        lengths, "length", ["doc_id", "piece"], "rank", ties=["serial"]
    )
    with_lane = ranked.select(
        "serial",
        "length",
        "rank",
        ((F.col("rank") + F.col("length")) % num_lanes).alias("lane"),
    )

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by([("length", "descending"), ("rank", "ascending")])
        bins, offsets = _pack(lane["length"].to_numpy(), capacity)
        sequence_ids = bins * num_lanes + lane["lane"].to_numpy()
        return pa.table(
            {"serial": lane["serial"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = with_lane.repartition(num_lanes, "lane").groupBy("lane")
    assignments = stage(
        assignments.applyInArrow(
            pack_lane, "serial long, sequence_id long, offset long"
        )
    )
    return staged.join(assignments, "serial", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, token count, and the ordered `doc_ids` and `offsets` of its pieces."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
