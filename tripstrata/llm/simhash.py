"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking (Manku et al., 2007)."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tripstrata.llm.batches import flatten_column, slice_batches, small_arrow_batches
from tripstrata.llm.components import find_connected_components
from tripstrata.llm.documents import (
    deduplicate_documents,
    select_id_and_text,
    text_hash,
    exclude_documents,
)
from tripstrata.operators.frames import union_by_name
from tripstrata.operators.joins import broadcast_if_small
from tripstrata.sources.scratch import stage

_BITS = 64
_SEED = 42
_HASHES_PER_SLICE = 1 << 16
# Matches up to 64 KiB of text, extended to the end of a word.
_TEXT_CHUNK_PATTERN = re.compile(rb"(?s).{1,65536}\S*")


def _iter_shingles(text: bytes, shingle_size: int) -> Iterator[bytes]:
    """Lazily iterate over the shingles of `text`. On bytes, `lower` and `split` only handle ASCII."""
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in _TEXT_CHUNK_PATTERN.finditer(text)
    )
    first_words = list(islice(words, shingle_size))
    shifted = (
        islice(word_iter, start, None)
        for start, word_iter in enumerate(
            tee(chain(first_words, words), len(first_words))
        )
    )
    return map(b" ".join, zip(*shifted))


def _compute_simhash(text: bytes, shingle_size: int) -> int:
    hashes = map(xxh64_intdigest, _iter_shingles(text, shingle_size), repeat(_SEED))
    bit_scores = np.zeros(_BITS, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, _HASHES_PER_SLICE), np.uint64)):
        bit_scores += 2 * np.unpackbits(hash_batch.view(np.uint8)).reshape(
            -1, _BITS
        ).sum(0, np.int32) - len(hash_batch)
    return np.packbits(bit_scores > 0).view(np.int64).item()


def compute_fingerprints(docs: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Return `doc_id`, `text_hash` and the 64-bit SimHash `fingerprint` for every row.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64 hash of more
    than half the shingles, including duplicates. Text with fewer than `shingle_size` words forms a single shingle.
    Shingles are processed in batches, so a task needs only a few megabytes beyond the text, regardless of its length.
    """
    if shingle_size < 1:
        raise ValueError("a shingle has at least one word")

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                _compute_simhash(text.as_py(), shingle_size) for text in batch["text"]
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    texts = select_id_and_text(docs, text_hash().alias("text_hash")).withColumn(
        "text", F.col("text").cast("binary")
    )
    return texts.mapInArrow(
        add_fingerprints, "doc_id long, text_hash long, fingerprint long"
    )


def _split_by_blocks(members: DataFrame, num_blocks: int, block_bits: int) -> DataFrame:
    """Assign each member to one sub-bucket per block of its `free` bits, removing that block from `free`."""

    def build_sub_bucket(block: int) -> Column:
        bit_offset = block * block_bits
        block_value = F.shiftrightunsigned("free", bit_offset).bitwiseAND(
            (1 << block_bits) - 1
        )
        high_bits = F.shiftleft(
            F.shiftrightunsigned(F.shiftrightunsigned("free", bit_offset), block_bits),
            bit_offset,
        )
        low_bits = F.col("free").bitwiseAND((1 << bit_offset) - 1)
        return F.struct(
            F.xxhash64("bucket", F.lit(block), block_value).alias("bucket"),
            high_bits.bitwiseOR(low_bits).alias("free"),
        )

    return members.select(
        "fingerprint", F.inline(F.array(*map(build_sub_bucket, range(num_blocks))))
    )


def _build_candidate_buckets(
    unique_fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Build buckets of at most `max_bucket_size` fingerprints so that every pair within `max_distance` shares one.

    Two fingerprints that differ in d bits match on at least one of any d + 1 blocks. The same holds for the
    remaining bits of fingerprints that share a block, so oversized buckets are split recursively without losing
    pairs. This terminates because a bucket with b free bits cannot contain more than 2^b fingerprints.
    """
    members = unique_fingerprints.select(
        "fingerprint",
        F.lit(0).cast("long").alias("bucket"),
        F.col("fingerprint").alias("free"),
    )
    num_blocks = max_distance + 1
    free_bits = _BITS
    levels = []
    while True:
        block_bits = free_bits // max(num_blocks, 2)
        bucketed = _split_by_blocks(members, num_blocks, block_bits)
        oversized = stage(
            bucketed.groupBy("bucket")
            .count()
            .filter(F.col("count") > max_bucket_size)
            .select("bucket")
        )
        if oversized.isEmpty():
            levels.append(bucketed)
            break
        oversized = broadcast_if_small(oversized)
        levels.append(bucketed.join(oversized, "bucket", "left_anti"))
        members = stage(bucketed.join(oversized, "bucket", "left_semi"))
        free_bits = free_bits - block_bits
    buckets = (
        union_by_name(levels)
        .groupBy("bucket")
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    return buckets.filter("size(members) > 1").select("members")


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components along the `left`-`right` edges and return each node's root (its smallest reachable node)."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances within each bucket and yield only enough edges to connect the near duplicates."""
    for buckets in slice_batches(batches, "members", _HASHES_PER_SLICE):
        members, offsets = flatten_column(buckets["members"])
        nodes, node_indices = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        bucket_end = np.repeat(offsets[1:], np.diff(offsets))
        indices, step = np.arange(len(members)), 1
        while len(indices := indices[indices + step < bucket_end[indices]]):
            distances = np.bitwise_count(
                (members[indices] ^ members[indices + step]).view(np.uint64)
            )
            matches = indices[distances <= max_distance]
            roots = _merge_components(
                roots, node_indices[matches], node_indices[matches + step]
            )
            step = step + 1
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, max_bucket_size: int = 512
) -> DataFrame:
    """Add `component_id` and `kept` to staged `compute_fingerprints` output. `max_bucket_size` affects only the query plan."""
    if max_distance < 0 or max_bucket_size <= 2**max_distance:
        raise ValueError(
            "max_distance must not be negative, and bucket_limit must exceed 2 ** max_distance"
        )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"
    )
    unique_fingerprints = stage(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    find_edges = partial(_find_spanning_edges, max_distance=max_distance)
    edges = _build_candidate_buckets(
        unique_fingerprints, max_distance, max_bucket_size
    ).mapInArrow(find_edges, "a long, b long")
    components = unique_fingerprints.join(
        find_connected_components(edges), F.col("fingerprint") == F.col("node"), "left"
    )
    components = stage(
        components.select(
            "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
        )
    )
    canonical_docs = stage(
        components.groupBy("root").agg(F.min("first").alias("keeper"))
    )
    return fingerprints.join(
        components.join(canonical_docs, "root"), "fingerprint"
    ).select(
        *fingerprints.columns,
        F.col("keeper.doc_id").alias("component_id"),
        (sort_key == F.col("keeper")).alias("kept"),
    )


def find_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group `docs` (doc_id, text) into connected components, linking fingerprints within Hamming distance `max_distance`.

    Each row yields `doc_id`, `text_hash`, `fingerprint`, `component_id` (the smallest id in its component) and
    `kept` (whether it is that document). Fingerprints are deduplicated before the search.

    Null, empty or blank text has fingerprint 0 and is matched like any other. Texts are never
    truncated. Null ids sort last, so `component_id` is null only if no member has an id. Duplicate rows
    get identical results. Empty input returns no rows.
    """
    with small_arrow_batches(docs.sparkSession):
        # Rebalance to write a few full-size files instead of one small file per input split.
        return group_fingerprints(
            stage(compute_fingerprints(docs, shingle_size).hint("rebalance")),
            max_distance,
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` group, preserving all columns."""
    duplicates = stage(
        find_near_duplicates(docs, shingle_size, max_distance).filter("NOT kept")
    )
    return exclude_documents(deduplicate_documents(docs, text_hash()), duplicates)
