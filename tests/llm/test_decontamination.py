"""Test BM25 retrieval against brute-force scoring, and detection of injected leaks. Benchmark items are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    create_documents_df,
    create_df,
    generate_text,
)
from tripstrata.llm import queries
from tripstrata.llm.bm25 import BlockMaxIndex, build_bm25_postings
from tripstrata.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    split_question_answer,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"
QUESTION = "Which of the seven lantern keepers of Orvane first rowed across the salt lake during the long frost?"
ANSWER = "It was old Merrowin, who carried nothing but a kettle."


def test_search_matches_brute_force_bm25(spark):
    rng = random.Random(0)

    def sample_terms(max_terms):
        return rng.choices(
            range(-150, 150),
            [1 / rank for rank in range(1, 301)],
            k=rng.randint(1, max_terms),
        )

    entries = [sample_terms(15) for _ in range(400)]
    search_queries = [sample_terms(40) for _ in range(150)]
    doc_freqs = Counter(term for entry in entries for term in set(entry))
    mean_length = sum(map(len, entries)) / len(entries)

    def score_bm25(query, entry):
        norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        idf = {
            term: math.log(1 + (400 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
            for term in entry
        }
        return sum(
            idf[term] * tf * 2.2 / (tf + norm)
            for term, tf in Counter(entry).items()
            if term in query
        )

    self_scores = [score_bm25(entry, entry) for entry in entries]
    scores = {
        (q, e): score_bm25(query, entries[e]) / self_scores[e]
        for q, query in enumerate(search_queries)
        for e in range(400)
    }
    index = BlockMaxIndex(
        build_bm25_postings(
            create_df(spark, enumerate(entries), "entry long, terms array<long>")
        ).toArrow()
    )
    positions, matched_terms = index.find_terms(np.concatenate(search_queries))
    query_ids = np.repeat(
        np.arange(len(search_queries)), list(map(len, search_queries))
    )[positions]
    for threshold in (0.05, 0.4, 0.9):
        actual = {
            (query, entry): score
            for query, entry, score in index.search(query_ids, matched_terms, threshold)
        }
        assert actual
        assert actual == pytest.approx(
            {pair: score for pair, score in scores.items() if score >= threshold}
        )


def test_detects_item_at_any_offset_and_in_any_index_pass(spark):
    long_item = generate_text(99, 300)
    items_df = create_df(
        spark,
        [
            (1, QUESTION, ANSWER),
            (2, long_item, None),
            (3, generate_text(98, 40), "yes"),
        ],
        ITEMS_SCHEMA,
    )
    rows = [
        (
            n,
            f"{generate_text(n, n)} {QUESTION} {ANSWER} {generate_text(n + 500, n % 7)}",
        )
        for n in range(70)
    ]
    rows += [
        (100, f"{generate_text(0, 40_000)} {long_item}"),
        *((n, generate_text(n, 400)) for n in range(200, 260)),
    ]
    for config in (LeakSearchConfig(), LeakSearchConfig(index_words=150)):
        leaks_df = find_leaks(
            create_documents_df(spark, rows), items_df, config
        ).filter("leaked")
        assert collect_row_counts(leaks_df, "doc_id", "item_id", "score") == Counter(
            [*((n, 1, 1.0) for n in range(70)), (100, 2, 1.0)]
        )


def test_overlap_determines_which_candidates_are_leaks(spark):
    words = QUESTION.split()
    rows = [
        (1, f"{QUESTION}\n\n{ANSWER}".upper().replace(" ", " — ")),
        (2, f"{generate_text(1)} {QUESTION} {generate_text(2)}"),
        (3, f"{QUESTION} {ANSWER}".replace("first", "once")),
        (
            4,
            " x ".join(
                " ".join(words[start : start + 3]) for start in range(0, len(words), 2)
            ),
        ),
        (5, "A kettle and the salt lake."),
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, rows),
        create_df(spark, [(1, QUESTION, ANSWER)], ITEMS_SCHEMA),
    )
    assert set(
        collect_row_counts(
            leaks_df, "doc_id", "question_overlap", "answer_overlap", "leaked"
        )
    ) == {
        (1, 1.0, 1.0, True),
        (2, 1.0, 0.0, True),
        (3, 17 / 18, 1.0, True),
        (4, 0.0, 0.0, False),
    }


def test_flags_long_excerpt_regardless_of_overlap_ratio(spark):
    words = [f"word{index}" for index in range(200)]
    items_df = create_df(
        spark, [(1, " ".join(words[:150]), " ".join(words[150:]))], ITEMS_SCHEMA
    )
    excerpts = [(start, 15) for start in range(130, 165)] + [(3, 12)]
    rows = [
        (start, " ".join([generate_text(start), *words[start : start + length], "end"]))
        for start, length in excerpts
    ]
    actual = collect_row_counts(
        find_leaks(create_documents_df(spark, rows), items_df),
        "doc_id",
        "excerpt_words",
        "leaked",
    )
    assert actual == Counter(
        (start, length, length == 15) for start, length in excerpts
    )


def test_detects_minimum_length_excerpt_across_segment_boundaries(spark):
    words = [f"word{index}" for index in range(128)]
    items_df = create_df(
        spark, [(1, " ".join(words[:80]), " ".join(words[80:]))], ITEMS_SCHEMA
    )
    rows = [
        (
            start,
            " ".join([generate_text(start, start), *words[start : start + 13], "end"]),
        )
        for start in range(116)
    ]
    actual = collect_row_counts(
        find_leaks(create_documents_df(spark, rows), items_df),
        "doc_id",
        "excerpt_words",
        "leaked",
    )
    assert actual == Counter((start, 13, True) for start, _ in rows)


def test_rejects_segment_shorter_than_excerpt():
    with pytest.raises(ValueError, match="excerpt_words"):
        LeakSearchConfig(segment_words=12)


def test_edge_case_rows(spark):
    item_rows = [(1, f"{QUESTION}\n{ANSWER}")] * 2 + [
        (None, generate_text(50, 8)),
        (2, None),
        (3, ""),
        (4, "One"),
    ]
    items_df = split_question_answer(
        create_df(spark, item_rows, "item_id long, text string")
    )
    assert (
        collect_row_counts(items_df, "question", "answer")[QUESTION, f"\n{ANSWER}"] == 2
    )
    contaminated_rows = [
        (7, f"{QUESTION} {ANSWER}"),
        (7, f"{QUESTION} {ANSWER}"),
        (None, generate_text(50, 8)),
    ]
    docs_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS + contaminated_rows)
    expected = Counter(
        [(doc_id, False) for doc_id, _ in EDGE_CASE_DOCUMENTS]
        + [(doc_id, True) for doc_id, _ in contaminated_rows]
    )
    assert (
        collect_row_counts(
            flag_contaminated(docs_df, items_df), "doc_id", "contaminated"
        )
        == expected
    )
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert collect_row_counts(clean_df, "doc_id", "text") == Counter(
        EDGE_CASE_DOCUMENTS
    )


def test_empty_tables(spark):
    assert (
        flag_contaminated(
            create_documents_df(spark, []),
            create_df(spark, [(1, QUESTION, ANSWER)], ITEMS_SCHEMA),
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, QUESTION)]),
            create_df(spark, [], ITEMS_SCHEMA),
        ).count()
        == 1
    )


def test_query_flags_documents_containing_benchmark_items(
    spark, generated_data, generated_texts
):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    benchmark = pq.read_table(f"{generated_data}/benchmark.parquet").to_pylist()
    items = {row["item_id"]: normalize(row["text"]) for row in benchmark}
    texts = {doc_id: normalize(text) for doc_id, text in generated_texts.items()}
    expected = {
        doc_id: sorted(item_id for item_id, item in items.items() if item in text)
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    flagged_rows = queries.benchmark_decontamination(spark, generated_data).collect()
    assert {row.doc_id: row.item_ids for row in flagged_rows} == expected
