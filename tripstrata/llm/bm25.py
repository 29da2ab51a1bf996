"""BM25 inverted index with score-threshold search using block-max WAND (Ding and Suel, 2011)."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.llm.batches import concat_ranges

_BLOCK_ENTRIES = 8
# When prefiltering queries, terms spanning more blocks than this use their global max impact as the bound.
_SCREENED_BLOCKS = 16
_PRESENCE_BITS = 22


def build_bm25_postings(
    entries: DataFrame, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Build postings (entry, term, impact) from materialized `entries` (entry, terms).

    The impact is the term's BM25 weight normalized by the entry's total weight. A query containing every
    term of an entry therefore scores 1, so a single threshold works for entries of any length.
    """
    n_entries, mean_length = entries.agg(F.count("*"), F.avg(F.size("terms"))).first()
    occurrences = entries.select(
        "entry", F.size("terms").alias("length"), F.explode("terms").alias("term")
    )
    term_counts = occurrences.groupBy("entry", "length", "term").agg(
        F.count("*").alias("tf")
    )
    idf = F.log1p((n_entries - F.count("*") + 0.5) / (F.count("*") + 0.5))
    tf = F.col("tf")
    relative_length = F.col("length") / (mean_length or 1)
    weight = F.col("idf") * tf * (k1 + 1) / (tf + k1 * (1 - b + b * relative_length))
    term_stats = term_counts.join(
        term_counts.groupBy("term").agg(idf.alias("idf")), "term"
    )
    return term_stats.select(
        "entry",
        "term",
        (weight / F.sum(weight).over(Window.partitionBy("entry"))).alias("impact"),
    )


def _find_run_starts(*sorted_keys: np.ndarray) -> np.ndarray:
    is_run_start = np.zeros(len(sorted_keys[0]), bool)
    is_run_start[:1] = True
    for keys in sorted_keys:
        is_run_start[1:] |= keys[1:] != keys[:-1]
    return np.flatnonzero(is_run_start)


class BlockMaxIndex:
    """Inverted index storing each term's posting list and its global and per-block maximum impacts."""

    def __init__(self, postings: pa.Table) -> None:
        postings = postings.sort_by([("term", "ascending"), ("entry", "ascending")])
        terms = postings["term"].to_numpy()
        self._names, self._entries = np.unique(
            postings["entry"].to_numpy(), return_inverse=True
        )
        self._impacts = postings["impact"].to_numpy()
        list_starts = _find_run_starts(terms)
        block_starts = _find_run_starts(terms, self._entries // _BLOCK_ENTRIES)
        self._terms = terms[list_starts]
        self._list_offsets = np.append(list_starts, len(terms))
        self._term_max = np.maximum.reduceat(self._impacts, list_starts)
        self._block_offsets = np.searchsorted(block_starts, self._list_offsets)
        self._blocks = self._entries[block_starts] // _BLOCK_ENTRIES
        self._block_max = np.maximum.reduceat(self._impacts, block_starts)
        self._present = np.zeros(1 << _PRESENCE_BITS, bool)
        self._present[self._terms & len(self._present) - 1] = True

    def find_terms(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and term IDs of the `keys` that exist in the index."""
        positions = np.flatnonzero(self._present[keys & len(self._present) - 1])
        term_ids = np.minimum(
            np.searchsorted(self._terms, keys[positions]), len(self._terms) - 1
        )
        is_indexed = self._terms[term_ids] == keys[positions]
        return positions[is_indexed], term_ids[is_indexed]

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query, entry, score) for matches scoring at least `threshold`. Duplicate query terms count once."""
        if not len(query_ids):
            return
        pairs = np.sort(query_ids * len(self._terms) + term_ids)
        query_ids, term_ids = np.divmod(
            pairs[_find_run_starts(pairs)], len(self._terms)
        )
        for query_id in np.flatnonzero(
            self._upper_bounds(query_ids, term_ids) >= threshold
        ):
            start, end = np.searchsorted(query_ids, [query_id, query_id + 1])
            for entry, score in self._wand(term_ids[start:end].tolist(), threshold):
                yield int(query_id), int(self._names[entry]), score

    def _upper_bounds(self, query_ids: np.ndarray, term_ids: np.ndarray) -> np.ndarray:
        """Return each query's highest block-max score bound. This vectorized prefilter prunes nearly all queries."""
        n_blocks = np.diff(self._block_offsets)[term_ids]
        is_common = n_blocks > _SCREENED_BLOCKS
        common_bounds = np.bincount(query_ids, self._term_max[term_ids] * is_common)
        n_blocks[is_common] = 0
        block_indices = concat_ranges(self._block_offsets[term_ids], n_blocks)
        query_block_keys = (
            np.repeat(query_ids, n_blocks) * len(self._names)
            + self._blocks[block_indices]
        )
        order = np.argsort(query_block_keys, kind="stable")
        starts = _find_run_starts(query_block_keys[order])
        max_block_bounds = np.zeros(len(common_bounds))
        block_bounds = np.add.reduceat(self._block_max[block_indices[order]], starts)
        np.maximum.at(
            max_block_bounds,
            query_block_keys[order[starts]] // len(self._names),
            block_bounds,
        )
        return common_bounds + max_block_bounds

    def _wand(
        self, term_ids: list[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        entries, impacts, list_offsets, term_max, blocks, block_offsets, block_max = (
            map(
                memoryview,
                (
                    self._entries,
                    self._impacts,
                    self._list_offsets,
                    self._term_max,
                    self._blocks,
                    self._block_offsets,
                    self._block_max,
                ),
            )
        )

        def get_block_bound(term: int, block: int) -> float:
            pos = bisect_left(
                blocks, block, block_offsets[term], block_offsets[term + 1]
            )
            return (
                block_max[pos]
                if pos < block_offsets[term + 1] and blocks[pos] == block
                else 0.0
            )

        cursors = sorted(
            (entries[list_offsets[term]], list_offsets[term], term) for term in term_ids
        )
        while True:
            # The pivot is the first entry where the cumulative score upper bound reaches the threshold.
            upper_bound = 0.0
            for pivot, _, term in cursors:
                upper_bound += term_max[term]
                if upper_bound >= threshold:
                    break
            else:
                return
            split_index = bisect_left(cursors, (pivot + 1,))
            leading_cursors, cursors = cursors[:split_index], cursors[split_index:]
            block = pivot // _BLOCK_ENTRIES
            if (
                sum(get_block_bound(term, block) for _, _, term in leading_cursors)
                < threshold
            ):
                target = min(
                    [
                        (block + 1) * _BLOCK_ENTRIES,
                        *(entry for entry, _, _ in cursors[:1]),
                    ]
                )
            elif leading_cursors[0][0] < pivot:
                target = pivot
            else:
                if (
                    score := sum(impacts[pos] for _, pos, _ in leading_cursors)
                ) >= threshold:
                    yield pivot, score
                target = pivot + 1
            for _, pos, term in leading_cursors:
                if (
                    pos := bisect_left(entries, target, pos, list_offsets[term + 1])
                ) < list_offsets[term + 1]:
                    cursors.append((entries[pos], pos, term))
            cursors.sort()
