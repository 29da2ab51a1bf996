"""License notice detection: a paragraph classifier whose predictions are confirmed by template matching.

The classifier is trained with Spark ML on a bounded set of examples. The corpus scan uses only
DataFrame functions, and the only text it shuffles is the paragraphs classified as notices.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstrata.llm.documents import select_id_and_text, text_hash
from tripstrata.llm.license_notices import HARD_NEGATIVES, NOTICES, UNKNOWN
from tripstrata.llm.ngrams import bigram_keys, extend, word_keys
from tripstrata.operators.frames import create_report_df
from tripstrata.operators.joins import broadcast_if_small
from tripstrata.sources.scratch import stage

Notices = Sequence[tuple[str, str | None, str]]

LINE_BREAK = "\n"
BLANK_LINE = r"\n\s*\n"

_VARIANTS_PER_SENTENCE = 24
_DROP_ONE_WORD_IN = 10
_LOOKUP_SLOTS = 2048


def _typed_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _ngram_keys(words: Column) -> Column:
    return F.concat(words, bigram_keys(words))


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator so Spark does not inline its expression into every downstream reference."""
    return df.withColumn(name, F.explode(F.array(value)))


@dataclass(frozen=True)
class LicenseClassifier:
    """Multinomial logistic regression on binary unigram and bigram features. Class 0 is unknown.

    Only n-grams from the labelled sentences have `weights`, so model size is independent of the corpus.
    `slope` and `shift` calibrate the odds of a family against the unknown class (Platt scaling).
    """

    notices: Notices
    families: list[str]
    intercepts: list[float]
    weights: dict[int, list[float]]
    slope: float = 1.0
    shift: float = 0.0

    def _logits(self, words: Column) -> Column:
        slots: list[list[dict]] = [[] for _ in range(_LOOKUP_SLOTS)]
        for gram, weights in self.weights.items():
            slots[gram % _LOOKUP_SLOTS].append({"gram": gram, "weights": weights})
        # Spark map lookups are linear scans, so store the weights in an array-backed hash table.
        keys = _typed_literal(
            [[entry["gram"] for entry in slot] for slot in slots], "array<array<long>>"
        )
        entries = _typed_literal(
            slots, "array<array<struct<gram: long, weights: array<double>>>>"
        )

        def in_vocabulary(gram: Column) -> Column:
            return F.array_contains(keys[gram.bitwiseAND(_LOOKUP_SLOTS - 1)], gram)

        def add_weights(logits: Column, gram: Column) -> Column:
            entry = F.filter(
                entries[gram.bitwiseAND(_LOOKUP_SLOTS - 1)],
                lambda entry: entry["gram"] == gram,
            )[0]
            return F.zip_with(
                logits, entry["weights"], lambda logit, weight: logit + weight
            )

        # Every in-vocabulary bigram starts with an in-vocabulary word, so only build bigrams at those positions.
        positions = F.filter(
            F.sequence(F.lit(0), F.size(words)),
            lambda pos: in_vocabulary(F.get(words, pos)),
        )
        grams = F.transform(
            positions,
            lambda pos: F.array(words[pos], extend(words[pos], F.get(words, pos + 1))),
        )
        known_grams = F.filter(F.array_distinct(F.flatten(grams)), in_vocabulary)
        return F.aggregate(
            known_grams, _typed_literal(self.intercepts, "array<double>"), add_weights
        )

    def score(self, paragraphs: DataFrame) -> DataFrame:
        """Add the `logits` for `words` and the uncalibrated `log_odds` of the top family against unknown."""
        scored = _with_column_evaluated_once(
            paragraphs, "logits", self._logits(F.col("words"))
        )
        return scored.withColumn(
            "log_odds",
            F.array_max(F.slice("logits", 2, len(self.families))) - F.col("logits")[0],
        )

    def _calibrated(self, log_odds: Column) -> Column:
        return 1 / (1 + F.exp(-self.slope * log_odds - self.shift))

    def classify(self, paragraphs: DataFrame, min_probability: float) -> DataFrame:
        """Return paragraphs classified as notices, with their `predictions` (`family`, `probability`, `is_likeliest`).

        Each family is scored only against unknown, so notices in the same paragraph do not compete for probability.
        """

        def build_prediction(family: Column, index: Column) -> Column:
            log_odds = F.col("logits")[index + 1] - F.col("logits")[0]
            is_likeliest = (log_odds == F.col("log_odds")).alias("is_likeliest")
            return F.struct(
                family.alias("family"),
                self._calibrated(log_odds).alias("probability"),
                is_likeliest,
            )

        predictions = F.filter(
            F.transform(F.lit(self.families), build_prediction),
            lambda p: p["probability"] >= min_probability,
        )
        notices = self.score(paragraphs).filter(
            self._calibrated(F.col("log_odds")) >= min_probability
        )
        return notices.select(*paragraphs.columns, predictions.alias("predictions"))


def _split_paragraphs(docs: DataFrame, paragraph_break: str) -> DataFrame:
    exploded = F.posexplode(F.split("text", paragraph_break)).alias("paragraph", "text")
    paragraphs = select_id_and_text(docs, text_hash().alias("text_hash")).select(
        "doc_id", "text_hash", exploded
    )
    return paragraphs.withColumn("words", word_keys(F.col("text")))


def _build_templates(spark: SparkSession, notices: Notices) -> DataFrame:
    notices_df = create_report_df(
        spark, notices, "family string, license string, text string"
    )
    return notices_df.select(
        "family", "license", word_keys(F.col("text")).alias("words")
    )


def _sample_background(
    docs: DataFrame, templates: DataFrame, size: int, paragraph_break: str
) -> DataFrame:
    """Sample and number up to `size` corpus paragraphs that contain less than half of each template's bigrams."""
    sampled_docs = docs.filter(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(1, docs.count()))) < size
    )
    sample = (
        _split_paragraphs(sampled_docs, paragraph_break)
        .select("words")
        .distinct()
        .orderBy(F.xxhash64("words"))
        .limit(size)
    )
    template_bigrams = [
        row[0]
        for row in templates.select(
            F.array_distinct(bigram_keys(F.col("words")))
        ).collect()
    ]
    matches_template = F.exists(
        _typed_literal(template_bigrams, "array<array<long>>"),
        lambda bigrams: 2 * F.size(F.array_intersect(bigrams, "pairs"))
        >= F.size(bigrams),
    )
    negatives = stage(sample.withColumn("pairs", bigram_keys(F.col("words")))).filter(
        ~matches_template
    )
    return stage(
        negatives.select(
            "words",
            (F.row_number().over(Window.orderBy(F.xxhash64("words"))) - 1).alias(
                "number"
            ),
        )
    )


def _build_training_examples(labelled: DataFrame, background: DataFrame) -> DataFrame:
    """Augment labelled sentences with word dropout and appended context, then add the background as negatives."""
    variants = labelled.withColumn(
        "variant", F.explode(F.sequence(F.lit(0), F.lit(_VARIANTS_PER_SENTENCE - 1)))
    )
    variants = variants.withColumn("seed", F.xxhash64("words", "variant"))
    background_index = F.when(
        F.col("variant") % 3 > 0, F.pmod("seed", F.lit(max(1, background.count())))
    )
    with_context = variants.withColumn("number", background_index).join(
        background.withColumnRenamed("words", "around"), "number", "left"
    )
    retained_words = F.filter(
        "words",
        lambda _, pos: F.pmod(F.xxhash64("seed", pos), F.lit(_DROP_ONE_WORD_IN)) > 0,
    )
    words = F.concat(retained_words, F.coalesce("around", F.array())).alias("words")
    examples = with_context.select(
        F.col("family").alias("truth"),
        words,
        (F.col("variant") % 4 == 3).alias("held_out"),
    )
    return examples.union(
        background.select(F.lit(UNKNOWN), "words", F.col("number") % 4 == 3)
    )


def train_classifier(
    docs: DataFrame,
    notices: Notices = NOTICES,
    hard_negatives: Sequence[str] = HARD_NEGATIVES,
    background_paragraphs: int = 2000,
    paragraph_break: str = LINE_BREAK,
) -> LicenseClassifier:
    """Fit the classifier on `notices` (family, license, text) and calibrate it on a 25% holdout set.

    The unknown class is trained on `hard_negatives` and up to `background_paragraphs` paragraphs from `docs`.
    """
    spark = docs.sparkSession
    labelled = stage(
        _build_templates(
            spark, [*notices, *((UNKNOWN, None, text) for text in hard_negatives)]
        )
    )
    background = _sample_background(
        docs,
        labelled.filter(F.col("family") != UNKNOWN),
        background_paragraphs,
        paragraph_break,
    )
    # Use a single sorted partition so the coefficients are deterministic across runs.
    examples = stage(
        _build_training_examples(labelled, background)
        .repartition(1)
        .sortWithinPartitions("truth", "words")
    )

    families = sorted({family for family, _, _ in notices})
    vocabulary = sorted(
        {
            gram
            for row in labelled.select(_ngram_keys(F.col("words"))).collect()
            for gram in row[0]
        }
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(map(str, vocabulary)), "grams", "features", binary=True
    )
    label = F.array_position(F.lit(families), F.col("truth")).alias("label")
    train_df = examples.filter("NOT held_out").select(
        label, _ngram_keys(F.col("words")).cast("array<string>").alias("grams")
    )
    model = LogisticRegression(family="multinomial", regParam=0.003, maxIter=40).fit(
        vectorizer.transform(train_df)
    )
    weights = dict(
        zip(
            vocabulary,
            model.coefficientMatrix.toArray().T.round(4).tolist(),
            strict=True,
        )
    )
    classifier = LicenseClassifier(
        notices, families, model.interceptVector.toArray().round(4).tolist(), weights
    )

    holdout_df = classifier.score(examples.filter("held_out"))
    holdout_df = stage(
        holdout_df.select(
            "log_odds", (F.col("truth") != UNKNOWN).cast("double").alias("label")
        )
    )
    calibration_df = VectorAssembler(
        inputCols=["log_odds"], outputCol="features"
    ).transform(holdout_df)
    calibration = LogisticRegression(regParam=0.001, maxIter=20).fit(calibration_df)
    return replace(
        classifier,
        slope=float(calibration.coefficients[0]),
        shift=calibration.intercept,
    )


def find_notices(
    docs: DataFrame,
    classifier: LicenseClassifier,
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
    paragraph_break: str = LINE_BREAK,
) -> DataFrame:
    """Classify every paragraph of `docs` (doc_id, text) and return one row per paragraph and detected family.

    Output columns are `doc_id`, `text_hash`, `paragraph` (zero-based), `text`, `family` and `probability`, plus
    details of the family's best-matching template: `license`, `matched` (number of its bigrams found), `similarity`
    (fraction found) and `confirmed` (whether the match confirms the family). Ties go to the longest template.
    Related licenses share most of their words, so families other than the top prediction require a full template
    match, and a partial match is not confirmed if full matches in the paragraph cover all of its bigrams.
    Use `BLANK_LINE` as the paragraph break for hard-wrapped text. Duplicate rows are counted once.
    """
    paragraph_cols = ["doc_id", "text_hash", "paragraph", "text"]
    prediction_cols = [*paragraph_cols, "family", "probability"]
    predictions = classifier.classify(
        _split_paragraphs(docs, paragraph_break), min_probability
    )
    predictions = stage(
        predictions.select(
            *paragraph_cols, "predictions", bigram_keys(F.col("words")).alias("pairs")
        )
    )
    templates = _build_templates(docs.sparkSession, classifier.notices)
    templates = templates.select(
        "family",
        "license",
        F.array_distinct(bigram_keys(F.col("words"))).alias("expected"),
    )
    overlap = F.array_intersect("expected", "pairs")
    matches = predictions.select("*", F.inline("predictions")).join(
        broadcast_if_small(templates), "family"
    )
    matches = matches.withColumns(
        {
            "similarity": F.try_divide(F.size(overlap), F.size("expected")),
            "matched": F.size(overlap),
            "shared": overlap,
        }
    )
    is_full_match = F.col("similarity") == 1
    match_cols = ["similarity", "matched", "license"]
    best_matches = matches.filter(F.col("is_likeliest") | is_full_match).groupBy(
        *prediction_cols
    )
    best_matches = best_matches.agg(
        F.max(F.struct(*match_cols, "shared")).alias("fit")
    ).select(*prediction_cols, "fit.*")
    covered_bigrams = F.flatten(
        F.collect_list(F.when(is_full_match, F.col("shared"))).over(
            Window.partitionBy(*paragraph_cols)
        )
    )
    is_partial_match = (F.col("similarity") >= min_similarity) & (
        F.size(F.array_except("shared", covered_bigrams)) > 0
    )
    return best_matches.select(
        *prediction_cols,
        *match_cols,
        (is_full_match | is_partial_match).alias("confirmed"),
    )


def scan_licenses(
    docs: DataFrame, classifier: LicenseClassifier, paragraph_break: str = LINE_BREAK
) -> DataFrame:
    """Return each row's `doc_id`, main notice, confirmed `families` and count of `unconfirmed` predictions.

    The main notice is the confirmed one with the most matched template bigrams; ties go to the earliest paragraph.
    It supplies `family`, `license`, `probability`, `similarity`, `paragraph` and `notice` (its text). If there is
    none, e.g. for null or empty text, the family is `unknown` and the rest are null. Texts and paragraphs are never
    truncated. Duplicate rows and rows with null ids each get a result. Empty input returns no rows.
    """
    doc_key = F.struct("doc_id", "text_hash").alias("name")
    confirmed = F.col("confirmed")
    detail_cols = ["license", "probability", "similarity", "paragraph"]
    sort_key = F.struct("matched", -F.col("paragraph"), "family", *detail_cols, "text")
    summaries = find_notices(docs, classifier, paragraph_break=paragraph_break).groupBy(
        doc_key
    )
    summaries = summaries.agg(
        F.max(F.when(confirmed, sort_key)).alias("main"),
        F.sort_array(F.collect_set(F.when(confirmed, F.col("family")))).alias(
            "families"
        ),
        F.count_if(~confirmed).alias("unconfirmed"),
    )
    keys_df = select_id_and_text(docs, text_hash().alias("text_hash")).select(doc_key)
    return keys_df.join(stage(summaries), "name", "left").select(
        "name.doc_id",
        F.coalesce("main.family", F.lit(UNKNOWN)).alias("family"),
        *[f"main.{col_name}" for col_name in detail_cols],
        F.col("main.text").alias("notice"),
        F.coalesce("families", F.array()).alias("families"),
        F.coalesce("unconfirmed", F.lit(0)).alias("unconfirmed"),
    )
