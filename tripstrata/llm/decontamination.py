"""Benchmark decontamination: retrieve candidate items for each passage with BM25, then verify n-gram overlap."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.llm.batches import (
    flatten_column,
    lengths_to_offsets,
    slice_batches,
    small_arrow_batches,
)
from tripstrata.llm.bm25 import BlockMaxIndex, build_bm25_postings
from tripstrata.llm.documents import select_id_and_text, text_hash, exclude_documents
from tripstrata.llm.ngrams import bigram_keys, extend_all, word_keys
from tripstrata.operators.frames import union_by_name
from tripstrata.sources.scratch import stage

_WORDS_PER_SLICE = 1 << 17
_MATCHES_SCHEMA = "doc_id long, text_hash long, item long, score double, question_words long, answer_words long, excerpt_words long"
_BEFORE_LAST_SENTENCE = r"(?s)^(.*[.?!:])\s+\S"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for benchmark leak detection. Index terms are word bigrams, ignoring case and punctuation.

    segment_words: maximum length in words of an indexed item segment. Passages are twice as long and
        overlap by half, so a copied segment is always fully contained in one passage.
    threshold: fraction of a segment's BM25 self-score that a passage must reach to retrieve it.
    run_words: n-gram length for verification. A word overlaps if it is in an n-gram shared with the document.
    min_overlap: minimum fraction of overlapping words for a question or answer to count as present.
    min_words: an item has leaked if its present parts overlap in this many words, or in all of the item's words.
    excerpt_words: an item of any length has also leaked if this many consecutive words overlap.
        Adjacent segments share `excerpt_words - 1` words, so every such excerpt fits within one segment.
    index_words: approximate number of item words per index. Each additional index costs another corpus scan.
    """

    segment_words: int = 32
    threshold: float = 0.2
    run_words: int = 5
    min_overlap: float = 0.5
    min_words: int = 8
    excerpt_words: int = 13
    index_words: int = 2_000_000

    def __post_init__(self) -> None:
        if not 2 <= self.excerpt_words <= self.segment_words:
            raise ValueError("excerpt_words must be from 2 to segment_words")


DEFAULT_SEARCH_CONFIG = LeakSearchConfig()


def split_question_answer(items: DataFrame) -> DataFrame:
    """Return `item_id`, `question` and `answer`, using the last sentence of each item's `text` as the answer."""
    text = F.coalesce("text", F.lit(""))
    question = F.coalesce(
        F.nullif(F.regexp_extract(text, _BEFORE_LAST_SENTENCE, 1), F.lit("")), text
    )
    return items.select(
        "item_id",
        question.alias("question"),
        F.substr(text, F.length(question) + 1).alias("answer"),
    )


def _segment_items(items: DataFrame, config: LeakSearchConfig) -> DataFrame:
    """Split each item into overlapping, evenly sized segments and return their bigram terms for indexing."""
    overlap = config.excerpt_words - 1
    item_words = items.selectExpr("item", "concat(question, answer) AS words").filter(
        "size(words) > 1"
    )
    segment_counts = item_words.selectExpr(
        "*",
        f"greatest(size(words) - {overlap}, 1) AS span",
        f"ceil(span / {config.segment_words - overlap}) AS n",
    )
    segment_bounds = segment_counts.selectExpr(
        "*", "explode(sequence(0L, n - 1)) AS k"
    ).selectExpr(
        "item",
        "words",
        "span * k div n AS start",
        f"span * (k + 1) div n + {overlap} AS stop",
    )
    segments = segment_bounds.selectExpr(
        "item", "slice(words, int(start + 1), int(stop - start)) AS words"
    )
    return segments.select("item", bigram_keys(F.col("words")).alias("terms"))


def _hash_ngrams(words: np.ndarray, length: int) -> np.ndarray:
    n_ngrams = max(len(words) - length + 1, 0)
    return reduce(
        extend_all, (words[offset : offset + n_ngrams] for offset in range(length))
    )


def _overlap_mask(
    words: np.ndarray, get_doc_ngrams: Callable[[int], np.ndarray], ngram_length: int
) -> np.ndarray:
    """Mark the words covered by an n-gram shared with the document. `get_doc_ngrams` must return sorted hashes."""
    length = min(ngram_length, len(words))
    if not length:
        return np.zeros(0, bool)
    item_ngrams = _hash_ngrams(words, length)
    doc_ngrams = get_doc_ngrams(length)
    is_shared = np.searchsorted(doc_ngrams, item_ngrams, "left") < np.searchsorted(
        doc_ngrams, item_ngrams, "right"
    )
    return np.convolve(is_shared, np.ones(length)) > 0


def _measure_overlap(
    question: np.ndarray,
    answer: np.ndarray,
    get_doc_ngrams: Callable[[int], np.ndarray],
    ngram_length: int,
) -> dict[str, int]:
    parts = (question, answer, np.concatenate([question, answer]))
    question_mask, answer_mask, item_mask = (
        _overlap_mask(part, get_doc_ngrams, ngram_length) for part in parts
    )
    unmatched_positions = np.flatnonzero(~np.pad(item_mask, 1))
    return {
        "question_words": int(question_mask.sum()),
        "answer_words": int(answer_mask.sum()),
        "excerpt_words": int(np.diff(unmatched_positions).max()) - 1,
    }


class _Matcher:
    """BM25 index over a shard of items, plus their tokens for verifying retrieved candidates."""

    def __init__(
        self,
        items: DataFrame,
        entries: DataFrame,
        postings: DataFrame,
        config: LeakSearchConfig,
    ) -> None:
        entries = entries.join(items, "item", "left_semi").select("entry", "item")
        self._index = BlockMaxIndex(
            postings.join(entries, "entry", "left_semi").toArrow()
        )
        self._items = (
            items.select("item", "question", "answer").toArrow().combine_chunks()
        )
        item_to_idx = {
            item: idx for idx, item in enumerate(self._items["item"].to_pylist())
        }
        self._place_of_entry = {
            entry: item_to_idx[item] for entry, item in entries.collect()
        }
        self._search = config

    def _retrieve(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], float]:
        """Return the best passage score for each retrieved (document index, item index) pair."""
        stride = self._search.segment_words
        positions, terms = self._index.find_terms(extend_all(words[:-1], words[1:]))
        rows = np.searchsorted(offsets, positions, "right") - 1
        within_doc = positions + 1 < offsets[rows + 1]
        positions = positions[within_doc]
        terms = terms[within_doc]
        rows = rows[within_doc]
        first_passage = lengths_to_offsets(np.diff(offsets) // stride + 1)
        stride_idx = (positions - offsets[rows]) // stride
        passages = np.concatenate(
            [
                first_passage[rows] + stride_idx,
                first_passage[rows] + np.maximum(stride_idx - 1, 0),
            ]
        )
        best_scores: dict[tuple[int, int], float] = defaultdict(float)
        for passage, entry, score in self._index.search(
            passages, np.tile(terms, 2), self._search.threshold
        ):
            pair = (
                int(np.searchsorted(first_passage, passage, "right")) - 1,
                self._place_of_entry[entry],
            )
            best_scores[pair] = max(best_scores[pair], score)
        return best_scores

    def _verify(
        self, docs: pa.RecordBatch, scores: dict[tuple[int, int], float]
    ) -> pa.RecordBatch:
        words, offsets = flatten_column(docs["words"])

        # Pairs are grouped by document, so its n-grams are sorted only once even if it contains a whole benchmark.
        @lru_cache(self._search.run_words)
        def get_sorted_ngrams(doc_idx: int, length: int) -> np.ndarray:
            return np.sort(
                _hash_ngrams(words[offsets[doc_idx] : offsets[doc_idx + 1]], length)
            )

        def compute_metrics(doc_idx: int, item_idx: int) -> dict[str, float]:
            item, question, answer = (
                column[item_idx] for column in self._items.columns
            )
            parts = (part.values.to_numpy() for part in (question, answer))
            overlap = _measure_overlap(
                *parts, partial(get_sorted_ngrams, doc_idx), self._search.run_words
            )
            return {"item": item.as_py(), "score": scores[doc_idx, item_idx]} | overlap

        doc_keys = docs.select(["doc_id", "text_hash"]).take(
            [doc_idx for doc_idx, _ in scores]
        )
        metrics = pa.RecordBatch.from_pylist(
            [compute_metrics(*pair) for pair in scores]
        )
        return pa.record_batch(
            doc_keys.columns + metrics.columns,
            doc_keys.column_names + metrics.column_names,
        )

    def match(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches with one row per document and retrieved item, including question and answer overlap counts."""
        for docs in slice_batches(batches, "words", _WORDS_PER_SLICE):
            if scores := self._retrieve(*flatten_column(docs["words"])):
                yield self._verify(docs, scores)


def find_leaks(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Return candidate matches between documents (doc_id, text) and benchmark items (item_id, question, answer).

    The output columns are `doc_id`, `text_hash`, `item_id`, `score`, `question_overlap`, `answer_overlap`,
    `excerpt_words` (the longest contiguous overlap) and `leaked`. Spark computes term weights over all items.
    The index is then sent to the executors and queried with every passage, so documents are never shuffled.

    A null text, question or answer is treated as empty, and an empty question or answer has a null overlap.
    Items with fewer than two words are never retrieved. Null ids are preserved, and duplicate rows produce a
    single pair. The result is empty if either input is empty.
    """
    token_columns = [
        word_keys(F.col(name)).alias(name) for name in ("question", "answer")
    ]
    items = stage(
        items.select("item_id", *token_columns)
        .distinct()
        .withColumn("item", F.monotonically_increasing_id())
    )
    entries = stage(
        _segment_items(items, config).withColumn(
            "entry", F.monotonically_increasing_id()
        )
    )
    postings = stage(build_bm25_postings(entries))
    n_words = F.size("question") + F.size("answer")
    n_shards = (items.agg(F.sum(n_words)).first()[0] or 0) // config.index_words + 1
    shards = (
        items.filter(F.pmod(F.xxhash64("item"), F.lit(n_shards)) == shard)
        for shard in range(n_shards)
    )
    matchers = (_Matcher(shard, entries, postings, config) for shard in shards)
    tokenized = select_id_and_text(docs).select(
        "doc_id",
        text_hash().alias("text_hash"),
        word_keys(F.col("text")).alias("words"),
    )
    with small_arrow_batches(docs.sparkSession):
        matches = union_by_name(
            stage(
                tokenized.mapInArrow(matcher.match, _MATCHES_SCHEMA).hint("rebalance")
            )
            for matcher in matchers
        )

    overlaps = {
        name: F.try_divide(f"{name}_words", F.size(name))
        for name in ("question", "answer")
    }
    n_matched_words = sum(
        F.when(overlap >= config.min_overlap, F.col(f"{name}_words")).otherwise(0)
        for name, overlap in overlaps.items()
    )
    is_present = n_matched_words >= F.least(F.lit(config.min_words), n_words)
    return (
        matches.distinct()
        .join(items, "item")
        .select(
            "doc_id",
            "text_hash",
            "item_id",
            F.round("score", 6).alias("score"),
            *[overlap.alias(f"{name}_overlap") for name, overlap in overlaps.items()],
            "excerpt_words",
            (is_present | (F.col("excerpt_words") >= config.excerpt_words)).alias(
                "leaked"
            ),
        )
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag, the leaked `item_ids`, and their maximum score and overlaps.

    Clean rows get empty `item_ids` and zero metrics. Nulls and duplicates are handled as in `find_leaks`,
    except that every input row produces an output row.
    """
    metrics = ("score", "question_overlap", "answer_overlap")
    doc_key = F.struct("doc_id", "text_hash").alias("name")
    leaks = find_leaks(docs, items, config).filter("leaked").groupBy(doc_key)
    leaks = leaks.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        *[F.max(c).alias(c) for c in metrics],
    )
    all_doc_keys = select_id_and_text(docs, text_hash().alias("text_hash")).select(
        doc_key
    )
    return all_doc_keys.join(stage(leaks), "name", "left").select(
        "name.doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        *[F.coalesce(metric, F.lit(0.0)).alias(metric) for metric in metrics],
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Drop documents in which `find_leaks` detects a leaked item, leaving all other rows unchanged."""
    return exclude_documents(
        docs, stage(find_leaks(docs, items, config).filter("leaked"))
    )
