"""Test perplexities against a reference Kneser-Ney model, and the quality filter against held-out labels."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import groupby

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    WORDS,
    collect_row_counts,
    create_df,
    generate_long_texts,
    get_training_first_words,
    generate_text,
)
from tripstrata.llm import kneser_ney, queries
from tripstrata.llm.quality import QualityFilterConfig, drop_low_quality, score_quality

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


class ReferenceKneserNeyModel:
    def __init__(self, texts, order, keep_singletons=True, max_run=None):
        self.order, self.max_run = order, max_run
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        suffix_counts = Counter(
            ngram[start:] for ngram in counts.elements() for start in range(order - 1)
        )
        self.pruned = (
            set()
            if keep_singletons
            else {ngram for ngram, n in suffix_counts.items() if n == 1}
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            count_freqs = Counter(counts.values())
            ratio = count_freqs[1] and count_freqs[1] / (
                count_freqs[1] + 2 * count_freqs[2]
            )
            estimates = {
                c: count_freqs[c]
                and c - (c + 1) * ratio * count_freqs[c + 1] / count_freqs[c]
                for c in (1, 2, 3)
            }
            self.discounts[length - 1] = [0] + [
                value if 0 < value < c else c / 2 for c, value in estimates.items()
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text, max_run=None):
        words = [
            match[0] for match in re.finditer(r"\w+|([^ \t-\r])(\1{3,})?", text or "")
        ]
        if max_run:
            words = [
                word if n < max_run else "<unknown>"
                for _, run in groupby(words)
                for n, word in enumerate(run)
            ]
        tokens = ["<begin>"] * (self.order - 1) + words + ["<end>"]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.followers[()]) + 1)
        )
        if not (next_word_counts := self.followers.get(ngram[:-1])):
            return lower_order_prob
        discounts = self.discounts[len(ngram) - 1]
        total = sum(next_word_counts.values())
        discounted = {
            word: n - discounts[min(n, 3)]
            for word, n in next_word_counts.items()
            if (*ngram[:-1], word) not in self.pruned
        }
        return (
            discounted.get(ngram[-1], 0)
            + (total - sum(discounted.values())) * lower_order_prob
        ) / total

    def perplexity(self, text):
        log_probs = [
            math.log(self.probability(ngram))
            for ngram in self.grams(text, self.max_run)
        ]
        return math.exp(-sum(log_probs) / len(log_probs))


@pytest.mark.parametrize(
    ("order", "keep_singletons", "max_run"),
    [(1, True, 1), (2, True, None), (4, True, None), (4, False, 2)],
)
def test_perplexities_match_reference_with_and_without_hot_ngrams(
    spark, order, keep_singletons, max_run
):
    texts_by_lang = {
        "aa": [generate_text(seed, 300) for seed in range(8)] + ["", "One"],
        None: ["x y x y z.", "y z", "x y z ----"],
    }
    reference_models = {
        lang: ReferenceKneserNeyModel(texts, order, keep_singletons, max_run)
        for lang, texts in texts_by_lang.items()
    }
    context = reference_models["aa"].grams(generate_text(0))[5][:-1]
    vocabulary = [*reference_models["aa"].followers[()], "<unknown>"]
    assert sum(
        reference_models["aa"].probability((*context, word)) for word in vocabulary
    ) == pytest.approx(1)

    training_df = create_df(
        spark,
        [(0, text, lang) for lang in texts_by_lang for text in texts_by_lang[lang]],
        DOCUMENTS_SCHEMA,
    )
    models = kneser_ney.train(training_df, order, keep_singletons)
    eval_texts = [
        None,
        "",
        "One",
        "x y z.",
        "Ünseen 🙂 !!",
        "x x x x y ---- z",
        generate_text(0),
        generate_text(0),
        generate_text(77, 500),
    ]
    rows = [
        (doc_id, text, lang)
        for doc_id, text in enumerate(eval_texts)
        for lang in ("aa", None, "zz")
    ]
    expected = {
        (doc_id, lang): (
            pytest.approx(reference_models[lang].perplexity(text), rel=1e-5)
            if lang in reference_models
            else None
        )
        for doc_id, text, lang in rows
    }
    for hot_ngrams in (0, 300):
        actual = kneser_ney.compute_perplexities(
            create_df(spark, rows, DOCUMENTS_SCHEMA), models, hot_ngrams, max_run
        ).collect()
        assert {(row.doc_id, row.lang): row.perplexity for row in actual} == expected


def test_edge_case_documents_and_training_sample_selection(spark):
    good_rows = [
        (doc_id, generate_text(doc_id, 150), lang)
        for lang, first_id in (("aa", 100), (None, 200))
        for doc_id in range(first_id, first_id + 80)
    ]
    # Deliberately corrupted test text.
    junk_rows = [
        (doc_id, generate_text(1).upper().replace(" ", "!! "), lang)
        for doc_id, lang in ((7, "aa"), (7, "aa"), (None, None))
    ]
    rows = [
        *good_rows,
        *junk_rows,
        *((doc_id, text, "aa") for doc_id, text in EDGE_CASE_DOCUMENTS),
        (900, "no model", "zz"),
    ]
    docs_df = create_df(spark, rows, DOCUMENTS_SCHEMA)
    trusted_ids_df = create_df(
        spark, [row[:1] for row in good_rows * 2] + [(None,)], "doc_id long"
    )
    settings = QualityFilterConfig(keep_singletons=True)

    scored_rows = score_quality(docs_df, trusted_ids_df, settings).collect()
    assert Counter((row.doc_id, row.lang) for row in scored_rows) == Counter(
        (doc_id, lang) for doc_id, _, lang in rows
    )
    scores_by_id = {row.doc_id: row for row in scored_rows}
    assert scores_by_id[1][1:] == scores_by_id[2][1:]
    assert scores_by_id[900][-4:] == (None, None, True, None)
    training_texts = [
        text
        for doc_id, text, lang in good_rows
        if lang
        and scores_by_id[doc_id].perplexity < scores_by_id[doc_id].max_perplexity / 5
    ]
    candidate_texts = [text for _, text, lang in good_rows if lang]
    training_fraction = 1 - settings.held_out
    normalized_hashes = {
        text: (xxhash.xxh64_intdigest(text.encode(), 42) / 2**64 + 0.5) % 1
        for text in candidate_texts
    }
    assert training_texts == [
        text for text in candidate_texts if normalized_hashes[text] < training_fraction
    ]

    filtered_df = drop_low_quality(docs_df, trusted_ids_df, settings)
    assert filtered_df.columns == docs_df.columns
    retained_counts = collect_row_counts(filtered_df, "doc_id", "text", "lang")
    assert not retained_counts.keys() & set(junk_rows)
    assert retained_counts >= Counter(
        [
            *good_rows,
            *(
                (doc_id, text, "aa")
                for doc_id, text in EDGE_CASE_DOCUMENTS
                if len(text or "") > 100
            ),
        ]
    )


def test_trains_on_all_trusted_text_except_holdout(spark, learned_texts):
    texts = generate_long_texts()
    docs_df = create_df(
        spark,
        [(doc_id, text, "aa") for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    assert learned_texts(
        lambda: score_quality(docs_df, docs_df.select("doc_id"))
    ) == get_training_first_words(texts)


def test_drops_keyword_stuffing_but_keeps_horizontal_rules(spark):
    good_rows = [
        (doc_id, generate_text(doc_id, 150), "aa") for doc_id in range(100, 180)
    ]
    horizontal_rule_row = (
        1,
        f"{generate_text(1, 80)}\n{'-' * 100_000}\n{generate_text(2, 80)}",
        "aa",
    )
    # Synthetic keyword stuffing: the most frequent word repeated, on its own and after normal text.
    keyword_stuffed_rows = [
        (2, f"{WORDS[0]} " * 200, "aa"),
        (3, generate_text(3, 40) + f" {WORDS[0]}" * 200, "aa"),
    ]
    trusted_ids_df = create_df(spark, [row[:1] for row in good_rows], "doc_id long")
    filtered_df = drop_low_quality(
        create_df(
            spark,
            [*good_rows, horizontal_rule_row, *keyword_stuffed_rows],
            DOCUMENTS_SCHEMA,
        ),
        trusted_ids_df,
    )
    assert collect_row_counts(filtered_df, "doc_id") == Counter(
        row[:1] for row in [*good_rows, horizontal_rule_row]
    )


def test_empty_tables(spark):
    empty_ids_df = create_df(spark, [], "doc_id long")
    assert (
        score_quality(create_df(spark, [], DOCUMENTS_SCHEMA), empty_ids_df).count() == 0
    )
    assert (
        drop_low_quality(
            create_df(spark, [(1, "alone", "aa")], DOCUMENTS_SCHEMA), empty_ids_df
        ).count()
        == 1
    )


@pytest.mark.parametrize(
    "settings", [QualityFilterConfig(), QualityFilterConfig(keep_singletons=True)]
)
def test_predicts_held_out_labels(spark, generated_data, settings):
    docs_df, labels_df = (
        spark.read.parquet(f"{generated_data}/{name}.parquet")
        for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    trusted_ids_df = queries.read_trusted_ids(spark, generated_data).filter(
        ~is_held_out
    )
    scored_df = score_quality(docs_df, trusted_ids_df, settings)
    eval_df = scored_df.join(labels_df, "doc_id").filter(
        is_held_out | (F.col("quality") == 0)
    )
    retention_by_label = dict(
        eval_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_by_label[1] >= 0.97
    assert retention_by_label[0] <= 0.25
    band_counts = collect_row_counts(scored_df, "band")
    assert all(
        0.3 < band_counts[(band,)] / band_counts.total() < 0.37
        for band in ("head", "middle", "tail")
    )
