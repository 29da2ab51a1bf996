"""Test the corpus pipeline per stage and end to end. The documents and the benchmark item are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    create_df,
    generate_long_texts,
    get_training_first_words,
    packed,
    reference_token_ids,
    generate_text,
)
from tripstrata.sources.scratch import stage

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
BENCHMARK_ITEM = generate_text(900, 40)
CLEAN_DOCUMENTS = [(n, generate_text(n, 200), "aa") for n in range(100, 200)] + [
    (200, generate_text(200, 3000), "aa")
]
# One document for each filter stage to drop, in stage order. The first is intentionally corrupted.
BAD_DOCUMENTS = [
    (300, generate_text(300).upper().replace(" ", "!! "), "aa"),
    (301, CLEAN_DOCUMENTS[0][1].replace(" ", "\n"), "aa"),
    (302, CLEAN_DOCUMENTS[-1][1] + " baba", "aa"),
    (303, f"{generate_text(303)} {BENCHMARK_ITEM}", "aa"),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": create_df(
            spark, CLEAN_DOCUMENTS + BAD_DOCUMENTS, DOCUMENTS_SCHEMA
        ),
        "labels": create_df(
            spark,
            [(n, 1) for n, *_ in CLEAN_DOCUMENTS] + [(None, 1), (300, None)],
            "doc_id long, quality int",
        ),
        "benchmark": create_df(
            spark, [(1, BENCHMARK_ITEM), (None, None)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_filter_drops_its_target_document_and_handles_edge_cases(spark, data_dir):
    edge_case_rows = [(doc_id, text, None) for doc_id, text in EDGE_CASE_DOCUMENTS]
    docs_df = create_df(
        spark, CLEAN_DOCUMENTS + BAD_DOCUMENTS + edge_case_rows, DOCUMENTS_SCHEMA
    )
    for stage_index, ((_, stage_fn), expected_edge_case_count) in enumerate(
        zip(corpus_pipeline.STAGES, (15, 9, 8, 8))
    ):
        filtered_df = stage(stage_fn(spark, docs_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        assert collect_row_counts(
            filtered_df.filter("lang = 'aa'"), "doc_id", "text", "lang"
        ) == Counter(CLEAN_DOCUMENTS + BAD_DOCUMENTS[stage_index + 1 :])
        assert filtered_df.filter("lang IS NULL").count() == expected_edge_case_count
        docs_df = filtered_df
    pieces_df = corpus_pipeline.pack(
        spark, create_df(spark, edge_case_rows, DOCUMENTS_SCHEMA), data_dir
    )
    assert collect_row_counts(pieces_df.filter("piece = 0"), "doc_id") == Counter(
        row[:1] for row in edge_case_rows
    )


def test_pipeline_packs_exactly_the_clean_documents(spark, data_dir):
    token_bytes_by_doc = {}
    for row in corpus_pipeline.run_pipeline(spark, data_dir).orderBy("piece").collect():
        token_bytes_by_doc[row.doc_id] = (
            token_bytes_by_doc.get(row.doc_id, b"") + row.ids
        )
    assert token_bytes_by_doc == {
        doc_id: packed(reference_token_ids(text, 2))
        for doc_id, text, _ in CLEAN_DOCUMENTS
    }


def test_cli_writes_assembled_sequences(spark, data_dir, tmp_path):
    corpus_pipeline.main([data_dir, str(tmp_path / "sequences")])
    sequences = spark.read.parquet(str(tmp_path / "sequences")).collect()
    assert all(len(row.ids) == 4 * row.n_tokens <= 4096 for row in sequences)
    assert sum(row.n_tokens for row in sequences) == sum(
        len(reference_token_ids(text, 2)) for _, text, _ in CLEAN_DOCUMENTS
    )


def test_every_stage_handles_empty_input(spark, data_dir):
    assert all(
        stage_fn(spark, create_df(spark, [], DOCUMENTS_SCHEMA), data_dir).isEmpty()
        for _, stage_fn in corpus_pipeline.STAGES
    )


def test_quality_stage_trains_on_all_trusted_text_except_holdout(
    spark, data_dir, learned_texts
):
    texts = generate_long_texts()
    docs_df = create_df(
        spark,
        [(n, text, "aa") for (n, *_), text in zip(CLEAN_DOCUMENTS, texts)],
        DOCUMENTS_SCHEMA,
    )
    assert learned_texts(
        lambda: corpus_pipeline.filter_quality(spark, docs_df, data_dir)
    ) == get_training_first_words(texts)
