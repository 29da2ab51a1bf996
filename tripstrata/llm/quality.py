"""Quality filtering: drop documents whose perplexity under a model of trusted text far exceeds that of trusted text."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.llm import kneser_ney
from tripstrata.llm.documents import select_id_and_text, text_hash, exclude_documents
from tripstrata.operators.joins import broadcast_if_small, join_segments
from tripstrata.sources.scratch import stage

_CELLS_PER_NAT = 1000


@dataclass(frozen=True)
class QualityFilterConfig:
    """Configuration for the perplexity filter. All settings apply per language.

    order: the model's maximum n-gram length.
    held_out: the fraction of trusted texts, selected by hash, held out to set the threshold, since perplexity is
        biased low on training data. All remaining trusted texts are used for training, with no size cap.
    keep_singletons: whether n-grams that occur once get weights. They make up most of a model and cause it to
        memorize its training texts, which then score better than texts of equal quality.
    max_run: consecutive occurrences of a token beyond this count are treated as unknown words.
    quantile, margin: the threshold is `margin` times this quantile of the perplexities of all held-out trusted
        texts, so it is independent of how much low-quality text the corpus contains.
    """

    order: int = 3
    held_out: float = 0.25
    keep_singletons: bool = False
    max_run: int | None = 3
    quantile: float = 0.99
    margin: float = 1.5


DEFAULT_FILTER_CONFIG = QualityFilterConfig()


def _filter_by_lang_and_text(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose (lang, text_hash) appears in `keys_df`."""
    join_key = F.struct("lang", "text_hash")
    return df.join(
        keys_df.select(join_key.alias("listed")),
        join_key == F.col("listed"),
        "left_semi",
    )


def _compute_perplexity_quantiles(
    scored: DataFrame, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute per-language perplexity quantiles from a log-scale histogram of all rows with 0.1%-wide bins."""
    bin_index = F.ceil(F.log("perplexity") * _CELLS_PER_NAT).alias("cell")
    histogram = (
        scored.filter("perplexity IS NOT NULL").groupBy("lang", bin_index).count()
    )
    quantiles = [
        F.exp(F.percentile("cell", probability, F.col("count")) / _CELLS_PER_NAT).alias(
            name
        )
        for name, probability in probabilities.items()
    ]
    return stage(histogram.groupBy("lang").agg(*quantiles))


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    config: QualityFilterConfig = DEFAULT_FILTER_CONFIG,
) -> DataFrame:
    """Score every row of `docs` (doc_id, text, lang) with a Kneser-Ney model trained on those in `trusted_ids` (doc_id).

    Output columns are `doc_id`, `text_hash`, `lang`, `n_tokens`, `perplexity`, `max_perplexity` (the language's
    threshold), `kept` and `band` (`head`, `middle` or `tail`, by perplexity tercile within the language). Rows
    exactly at the threshold are kept. Texts are never truncated.

    Null text is treated as empty, and a null language as a separate language. Duplicates count once for training and
    the threshold, but each gets a result. Languages with too few trusted texts for a model or threshold get nulls in
    those columns, and their rows are kept. Rows with null ids are scored but never trusted. Empty input returns no rows.
    """
    hashed_docs = select_id_and_text(docs, "lang", text_hash().alias("text_hash"))
    trusted_docs = hashed_docs.join(
        broadcast_if_small(trusted_ids.select("doc_id")), "doc_id", "left_semi"
    )
    is_train = F.col("text_hash") / 2.0**64 + 0.5 < 1 - config.held_out
    train_df = trusted_docs.filter(is_train).select("lang", "text").distinct()
    models = kneser_ney.train(train_df, config.order, config.keep_singletons)
    scored = kneser_ney.compute_perplexities(docs, models, max_run=config.max_run)

    holdout_df = _filter_by_lang_and_text(
        scored,
        stage(trusted_docs.filter(~is_train).select("lang", "text_hash").distinct()),
    )
    baselines = _compute_perplexity_quantiles(
        holdout_df.select("lang", "text_hash", "perplexity").distinct(),
        {"usual": config.quantile},
    )
    terciles = _compute_perplexity_quantiles(scored, {"head": 1 / 3, "middle": 2 / 3})
    perplexity = F.col("perplexity")
    threshold = F.col("usual") * config.margin
    band = F.when(perplexity <= F.col("head"), "head").when(
        perplexity <= F.col("middle"), "middle"
    )
    return join_segments(
        join_segments(scored, baselines, ["lang"], "left"), terciles, ["lang"], "left"
    ).select(
        *scored.columns,
        threshold.alias("max_perplexity"),
        F.coalesce(perplexity <= threshold, F.lit(True)).alias("kept"),
        band.when(perplexity.isNotNull(), "tail").alias("band"),
    )


def drop_low_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    config: QualityFilterConfig = DEFAULT_FILTER_CONFIG,
) -> DataFrame:
    """Return the input rows that `score_quality` marks as kept, unchanged."""
    return exclude_documents(
        docs, stage(score_quality(docs, trusted_ids, config).filter("NOT kept"))
    )
