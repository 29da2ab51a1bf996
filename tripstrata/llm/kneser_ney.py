"""Interpolated modified Kneser-Ney n-gram models (Chen and Goodman, 1998), one per language.

A model is stored as one additive weight per n-gram: the gain in its last word's log probability over the
backoff estimate, plus its own log backoff factor as a context. A text's log probability is then a per-token
baseline (`floor`) plus the weights of all its n-grams, so scoring is a join on n-gram keys followed by a sum.

Expanding a text into n-grams multiplies its size, so counting and scoring run in multiple passes. Each pass
processes a subset of the rows, and its shuffle files are cleaned up before the next pass starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.llm.batches import flatten_column, slice_batches, small_arrow_batches
from tripstrata.llm.documents import select_id_and_text, text_hash
from tripstrata.llm.ngrams import extend, extend_all, match_keys
from tripstrata.operators.frames import union_by_name
from tripstrata.operators.joins import broadcast_if_small
from tripstrata.session import borrowed_settings
from tripstrata.sources.scratch import stage, staged

# Words keep their case and each symbol is a token, since both help distinguish prose from low-quality text.
# A run of four or more identical symbols, such as a horizontal rule, is a single token.
TOKEN_PATTERN = r"[\p{L}\p{N}\p{M}]+|(\S)(?:\1{3,}+)?"

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Weights are quantized to integer multiples of this, so that results do not depend on summation order.
_NATS_PER_WEIGHT_UNIT = 2.0**-20
_LOG_FREQUENCY_SCALE = 256
_BLOOM_FILTER_WORDS = 1 << 20
_BLOOM_FILTER_SHIFTS = (32, 38, 44, 50)
_TOKENS_PER_SLICE = 1 << 16
_NUM_PASSES = 4
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_BEGIN, _END = " begin", " end"
_UNKNOWN_WORD = 1
_TERM_COLUMNS = ["name", "key", "times", "n_tokens", "hot_weight"]


@dataclass(frozen=True)
class LanguageModels:
    """Trained models: `weights` (key, weight, heat) per n-gram and `floors` (model, floor) per language.

    `heat` is the n-gram's scaled log frequency in the training data.
    """

    order: int
    weights: DataFrame
    floors: DataFrame


def _model_key() -> Column:
    return F.xxhash64(F.lit("model"), "lang").alias("model")


def _tokenize(order: int) -> Column:
    bos_token = F.xxhash64(F.lit(_BEGIN))
    eos_token = F.xxhash64(F.lit(_END))
    tokens = match_keys(F.coalesce("text", F.lit("")), TOKEN_PATTERN)
    return F.concat(
        F.array_repeat(bos_token, order - 1), tokens, F.array(eos_token)
    ).alias("tokens")


def _split_into_passes(rows: DataFrame, hash_column: str) -> Iterator[DataFrame]:
    return (
        rows.where(F.pmod(hash_column, F.lit(_NUM_PASSES)) == pass_idx)
        for pass_idx in range(_NUM_PASSES)
    )


def _ngram_columns(length: int) -> list[str]:
    """Return an n-gram's column names. `w0` is the last word, so dropping the first word needs no renaming."""
    return ["model", *(f"w{offset}" for offset in reversed(range(length)))]


def _extract_highest_order_ngrams(tokenized: DataFrame, order: int) -> DataFrame:
    starts = F.explode(F.sequence(F.lit(0), F.size("tokens") - order))
    words = [
        F.col("tokens")[F.col("start") + i].alias(name)
        for i, name in enumerate(_ngram_columns(order)[1:])
    ]
    return tokenized.withColumn("start", starts).select("model", *words)


def _count_ngrams(ngrams: DataFrame, order: int, keep_singletons: bool) -> DataFrame:
    """Return `length` and raw count (`uses`) for the highest-order n-grams and their null-padded suffixes."""
    suffixes = [_ngram_columns(length) for length in range(1, order + 1)]
    counts = ngrams.groupingSets(suffixes, *_ngram_columns(order)).agg(
        F.count("*").alias("uses")
    )
    counts = counts.withColumn(
        "length",
        sum(F.col(word).isNotNull().cast("int") for word in _ngram_columns(order)[1:]),
    )
    return counts if keep_singletons else counts.where("length = 1 OR uses > 1")


def _compute_continuation_counts(raw_counts: DataFrame, length: int) -> DataFrame:
    """Count each n-gram's distinct preceding words: its raw count minus the repeats of each left extension."""
    raw_count = F.col("uses")
    is_current_order = F.col("length") == length
    by_suffix = raw_counts.where(F.col("length").isin(length, length + 1)).groupBy(
        *_ngram_columns(length)
    )
    return by_suffix.agg(
        F.max(raw_count).alias("uses"),
        F.sum(F.when(is_current_order, raw_count).otherwise(1 - raw_count)).alias(
            "count"
        ),
    )


def _estimate_discounts(counts: DataFrame, corpus_sizes: DataFrame) -> DataFrame:
    """Add each model's discounts for counts of 1, 2 and 3+ to `corpus_sizes`, using counts of counts 1 to 4."""
    histogram = F.array(
        *[F.count_if(F.col("count") == count) for count in (1, 2, 3, 4)]
    ).alias("spectrum")
    model_stats = (
        counts.groupBy("model")
        .agg(histogram, F.sum("uses").alias("uses"))
        .join(corpus_sizes, "model")
    )
    counts_of_counts = {count: F.col("spectrum")[count - 1] for count in (1, 2, 3, 4)}
    counts_of_counts[1] += F.col("n_tokens") - F.col("uses")
    ratio = F.try_divide(
        counts_of_counts[1], counts_of_counts[1] + 2 * counts_of_counts[2]
    )

    def compute_discount(count: int, fallback: float) -> Column:
        estimate = count - (count + 1) * ratio * F.try_divide(
            counts_of_counts[count + 1], counts_of_counts[count]
        )
        return F.when((estimate > 0) & (estimate < count), estimate).otherwise(fallback)

    estimates = [
        compute_discount(count, fallback)
        for count, fallback in enumerate(FALLBACK_DISCOUNTS, 1)
    ]
    return model_stats.select(
        *corpus_sizes.columns, F.array(*estimates).alias("discounts")
    )


def _compute_context_stats(
    counts: DataFrame, raw_counts: DataFrame, discounts: DataFrame, length: int
) -> DataFrame:
    """Compute each context's `occurrences`, `total` count, distinct next words (`followers`) and `backoff` mass.

    Occurrences not covered by an n-gram in `counts` are attributed to pruned singletons.
    """
    context_cols = _ngram_columns(length)[:-1]
    count_bins = F.array(
        *[F.count_if(F.least("count", F.lit(3)) == count) for count in (1, 2, 3)]
    )
    context_totals = counts.groupBy(*context_cols).agg(
        *[F.sum(name).alias(name) for name in ("count", "uses")],
        F.count("*").alias("followers"),
        count_bins.alias("classes"),
    )
    context_counts = (
        raw_counts.where(F.col("length") == length - 1)
        .select(*_ngram_columns(length - 1), "uses")
        .toDF(*context_cols, "as_gram")
    )
    joined = context_totals.join(context_counts, context_cols, "left").join(
        broadcast_if_small(discounts), "model"
    )
    # Two contexts have no n-gram count: the empty context and the beginning-of-sequence (BOS) padding.
    occurrences = F.coalesce("as_gram", "n_tokens" if length == 1 else "n_texts")
    singletons = occurrences - F.col("uses")
    total = F.col("count") + singletons
    backoff_mass = singletons + sum(
        F.col("discounts")[i] * F.col("classes")[i] for i in range(3)
    )
    stats = {
        "occurrences": occurrences,
        "total": total,
        "backoff": backoff_mass / total,
    }
    return joined.withColumns(stats).select(
        *context_cols, *stats, "followers", "discounts"
    )


def _build_weights(
    rows: DataFrame, columns: list[str], log_weight: Column, count_column: str
) -> DataFrame:
    key = reduce(extend, map(F.col, columns))
    weight = F.rint(log_weight / _NATS_PER_WEIGHT_UNIT).cast("long")
    return rows.select(
        key.alias("key"),
        weight.alias("weight"),
        F.floor(_LOG_FREQUENCY_SCALE * F.log(count_column)).alias("heat"),
    )


def train(
    texts: DataFrame, order: int = 3, keep_singletons: bool = True
) -> LanguageModels:
    """Train one model per language, reading `texts` (lang, text) once. A null `lang` gets its own model.

    The highest order uses raw counts, and lower orders use continuation counts (distinct preceding words).
    Unigrams are interpolated with a uniform distribution over the vocabulary plus one unknown word.

    If `keep_singletons` is false, multi-word n-grams that occur only once are pruned and their probability mass
    goes to the lower order. They still contribute to all totals, continuation counts and discounts.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    with borrowed_settings(
        texts.sparkSession, _SHUFFLE_CLEANUP_CONF
    ), ExitStack() as stack:

        def stage_temp(rows: DataFrame) -> DataFrame:
            return stack.enter_context(staged(rows))

        with staged(texts.select(_model_key(), _tokenize(order))) as tokenized:
            shards = _split_into_passes(
                _extract_highest_order_ngrams(tokenized, order), "w0"
            )
            raw_counts = union_by_name(
                stage_temp(_count_ngrams(shard, order, keep_singletons))
                for shard in shards
            )
        eos_count = F.when(F.col("w0") == F.xxhash64(F.lit(_END)), F.col("uses"))
        unigrams = raw_counts.where("length = 1").groupBy("model")
        corpus_sizes = stage_temp(
            unigrams.agg(
                F.sum("uses").alias("n_tokens"), F.sum(eos_count).alias("n_texts")
            )
        )

        weights, lower_order_probs, floors = [], None, None
        for length in range(1, order + 1):
            ngram_cols, context_cols = (
                _ngram_columns(length),
                _ngram_columns(length)[:-1],
            )
            counts = stage_temp(_compute_continuation_counts(raw_counts, length))
            contexts = stage_temp(
                _compute_context_stats(
                    counts,
                    raw_counts,
                    stage_temp(_estimate_discounts(counts, corpus_sizes)),
                    length,
                )
            )
            if lower_order_probs is None:
                contexts = contexts.withColumn("lower", 1 / (F.col("followers") + 1))
                floors = stage(
                    contexts.selectExpr("model", "ln(backoff * lower) AS floor")
                )
                ngram_stats = counts.join(broadcast_if_small(contexts), context_cols)
            else:
                weights.append(
                    _build_weights(
                        contexts, context_cols, F.log("backoff"), "occurrences"
                    )
                )
                ngram_stats = counts.join(
                    lower_order_probs, _ngram_columns(length - 1)
                ).join(contexts, context_cols)
            discounted_prob = "(count - discounts[least(count, 3) - 1]) / total AS own"
            ngram_stats = stage_temp(
                ngram_stats.selectExpr(
                    *ngram_cols,
                    "uses",
                    discounted_prob,
                    "backoff * lower AS backed_off",
                )
            )
            weights.append(
                _build_weights(
                    ngram_stats,
                    ngram_cols,
                    F.log1p(F.col("own") / F.col("backed_off")),
                    "uses",
                )
            )
            lower_order_probs = ngram_stats.selectExpr(
                *ngram_cols, "own + backed_off AS lower"
            )
        total_weights = (
            union_by_name(weights)
            .groupBy("key")
            .agg(F.sum("weight").alias("weight"), F.max("heat").alias("heat"))
        )
        return LanguageModels(order, stage(total_weights), floors)


def _count_preceding_repeats(tokens: np.ndarray) -> np.ndarray:
    """Count the consecutive copies of each token that immediately precede it."""
    positions = np.arange(len(tokens))
    is_run_start = np.concatenate([[True], tokens[1:] != tokens[:-1]])
    return positions - np.maximum.accumulate(positions * is_run_start)


class _NgramPrefilter:
    """Map-side prefilter holding the weights of the most frequent n-grams and a Bloom filter of all keys.

    The local weights keep hot keys out of the join, and the Bloom filter drops most n-grams that would not match.
    """

    def __init__(
        self,
        weights: DataFrame,
        hot_weights: DataFrame,
        order: int,
        max_run: int | None,
    ) -> None:
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BLOOM_FILTER_SHIFTS
        )
        bloom_words = weights.groupBy(
            F.col("key").bitwiseAND(_BLOOM_FILTER_WORDS - 1).alias("word")
        )
        bloom_words = bloom_words.agg(
            F.bit_or(F.expr(mask_expr)).alias("bits")
        ).toArrow()
        self._filter = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
        self._filter[bloom_words["word"].to_numpy()] = bloom_words["bits"].to_numpy()
        self._keys, self._weights = (
            column.to_numpy()
            for column in hot_weights.select("key", "weight").toArrow().columns
        )
        self._order, self._max_run = order, max_run

    def _may_hold(self, keys: np.ndarray) -> np.ndarray:
        masks = reduce(
            np.bitwise_or,
            (np.int64(1) << (keys >> shift & 63) for shift in _BLOOM_FILTER_SHIFTS),
        )
        return self._filter[keys & _BLOOM_FILTER_WORDS - 1] & masks == masks

    def _candidates(self, docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and key of every n-gram that passes the Bloom filter."""
        tokens, offsets = flatten_column(docs["tokens"])
        rows = np.repeat(np.arange(docs.num_rows), np.diff(offsets))
        model_keys = docs["model"].to_numpy()[rows]
        positions = np.arange(len(tokens)) - offsets[rows] - (self._order - 1)
        if self._max_run:
            tokens = np.where(
                np.minimum(positions, _count_preceding_repeats(tokens))
                >= self._max_run,
                _UNKNOWN_WORD,
                tokens,
            )
        # Within the padding, only n-grams ending at the last BOS token are contexts for a scored token.
        is_scored = positions >= -1
        candidate_rows, candidate_keys = [], []
        keys = model_keys
        for i in range(self._order):
            keys = extend_all(keys[: len(tokens) - i], tokens[i:])
            hits = np.flatnonzero(
                self._may_hold(keys) & is_scored[i:] & (rows[i:] == rows[: len(keys)])
            )
            candidate_rows.append(rows[hits])
            candidate_keys.append(keys[hits])
        return np.concatenate(candidate_rows), np.concatenate(candidate_keys)

    def weigh(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each text's score terms: one row with `n_tokens` and `hot_weight`, plus one per `key` to be joined."""
        hot_keys = pd.Index(self._keys)
        for docs in slice_batches(batches, "tokens", _TOKENS_PER_SLICE):
            names = docs["name"].to_numpy()
            rows, keys = self._candidates(docs)
            hot_indices = hot_keys.get_indexer(keys)
            is_hot = hot_indices >= 0
            hot_weight = np.zeros_like(names)
            np.add.at(hot_weight, rows[is_hot], self._weights[hot_indices[is_hot]])
            n_tokens = pc.list_value_length(docs["tokens"]).to_numpy().astype(
                np.int64
            ) - (self._order - 1)
            # These rows need no match. Use the document hash (`name`) as their join key to avoid skew.
            yield pa.record_batch(
                [names, names, np.zeros_like(names), n_tokens, hot_weight],
                _TERM_COLUMNS,
            )
            if not is_hot.all():
                yield _count_rare_terms(names[rows[~is_hot]], keys[~is_hot])


def _count_rare_terms(names: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """Return one row per distinct (document hash, n-gram key) pair, with its occurrence count in `times`."""
    codes, pair_keys = pd.factorize(names ^ keys)
    doc_hashes = np.empty_like(pair_keys)
    zeros = np.zeros_like(pair_keys)
    doc_hashes[codes] = names
    return pa.record_batch(
        [doc_hashes, pair_keys ^ doc_hashes, np.bincount(codes), zeros, zeros],
        _TERM_COLUMNS,
    )


def _is_hot(weights: DataFrame, limit: int) -> Column:
    """Return a predicate selecting the most frequent n-grams, capped at both `limit` and a quarter of the total."""
    histogram = sorted(weights.groupBy("heat").count().collect(), reverse=True)
    remaining = min(limit, sum(n_ngrams for _, n_ngrams in histogram) // 4)
    for log_frequency, n_ngrams in histogram:
        remaining -= n_ngrams
        if remaining < 0:
            return F.col("heat") > log_frequency
    return F.lit(False)


def _compute_mean_weights(terms: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute each text's `n_tokens` and per-token `mean_weight`. Duplicates share a `name` and keep the same mean."""
    weight = (
        F.col("hot_weight") + F.col("times") * F.coalesce("weight", F.lit(0))
    ) * _NATS_PER_WEIGHT_UNIT
    terms_by_doc = terms.join(weights, "key", "left").groupBy("name")
    return terms_by_doc.agg(
        (F.sum(weight) / F.sum("n_tokens")).alias("mean_weight"),
        F.max("n_tokens").alias("n_tokens"),
    )


def compute_perplexities(
    docs: DataFrame,
    models: LanguageModels,
    hot_ngrams: int = 1 << 19,
    max_run: int | None = None,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `lang`, `n_tokens` and `perplexity` for every row of `docs` (doc_id, text, lang).

    At most `hot_ngrams` weights are sent to every task. The rest are looked up through a join partitioned by
    key, so models can be of any size and the limit affects only the query plan. Consecutive identical tokens
    beyond the first `max_run` are scored as unknown words, since repeating a common word yields low perplexity.

    The end-of-sequence marker counts as a token, so null or empty text has one token. Perplexity is null for
    languages without a model. Duplicate rows and rows with null ids are scored normally.
    """
    is_hot = _is_hot(models.weights, hot_ngrams)
    prefilter = _NgramPrefilter(
        models.weights, models.weights.where(is_hot), models.order, max_run
    )
    doc_hash = F.xxhash64("lang", text_hash()).alias("name")
    keyed_docs = select_id_and_text(
        docs, "lang", text_hash().alias("text_hash"), doc_hash, _model_key()
    )

    def score_shard(shard: DataFrame) -> DataFrame:
        tokenized = shard.select("name", "model", _tokenize(models.order))
        terms = tokenized.mapInArrow(
            prefilter.weigh, ", ".join(f"{column} long" for column in _TERM_COLUMNS)
        )
        return _compute_mean_weights(terms, models.weights.where(~is_hot))

    with small_arrow_batches(docs.sparkSession), borrowed_settings(
        docs.sparkSession, _SHUFFLE_CLEANUP_CONF
    ):
        mean_weights = union_by_name(
            stage(score_shard(shard))
            for shard in _split_into_passes(keyed_docs, "name")
        )
    scored = keyed_docs.join(mean_weights, "name").join(
        broadcast_if_small(models.floors), "model", "left"
    )
    perplexity = F.exp(-F.col("floor") - F.col("mean_weight")).alias("perplexity")
    return stage(scored.select("doc_id", "text_hash", "lang", "n_tokens", perplexity))
