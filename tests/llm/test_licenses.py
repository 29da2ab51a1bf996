"""Test license scanning, including notice variants not seen in training. All documents are synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    create_documents_df,
    generate_text,
)
from tripstrata.llm import queries
from tripstrata.llm.license_notices import NOTICES
from tripstrata.llm.licenses import (
    BLANK_LINE,
    find_notices,
    scan_licenses,
    train_classifier,
)


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (n, f"{generate_text(n)} of the\n{generate_text(-n, 20)}") for n in range(200)
    ]
    return train_classifier(
        create_documents_df(
            spark, [*rows, *EDGE_CASE_DOCUMENTS, *[(0, "All rights reserved.")] * 100]
        )
    )


def test_recognizes_every_template(spark, classifier):
    result_df = scan_licenses(
        create_documents_df(spark, enumerate(text for *_, text in NOTICES)), classifier
    )
    assert collect_row_counts(result_df, "doc_id", "family", "license") == Counter(
        (n, *notice[:2]) for n, notice in enumerate(NOTICES)
    )
    assert result_df.filter("size(families) != 1").isEmpty()


def test_classifies_unseen_notices_and_ignores_incidental_mentions(spark, classifier):
    cases = {
        "# This tool is released under the MIT licence.": "MIT",
        'Licensed under the Apache License, Version 2.0 (the "License"); see the notice file.': "Apache",
        "Our code is licensed under the GNU General Public License version 2 or later.": "GPL",
        "Published under the GNU Lesser General Public License, version 2.1.": "LGPL",
        "The server is LICENSED UNDER THE GNU AFFERO GENERAL PUBLIC LICENSE.": "AGPL",
        "Photos are licensed under CC BY-SA 4.0 unless noted.": "CC-BY-SA",
        f"{generate_text(1, 5000)} Licensed under CC BY-NC 4.0. {generate_text(2, 5000)}": "CC-BY-NC",
        "© 2031 Orvane Lantern Works. All Rights Reserved": "proprietary",
        "Licensed under the Orvane Community License.": "unknown",
        "Taxis are licensed under the rules of the city.": "unknown",
        "He lost his license in the year that he left MIT.": "unknown",
        "All of the rights were reserved for the king.": "unknown",
    }
    rows = [
        (n, f"{generate_text(n)}\n{text}\n{generate_text(n + 50)}")
        for n, text in enumerate(cases)
    ]
    results = (
        scan_licenses(create_documents_df(spark, rows), classifier)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.family for row in results] == list(cases.values())
    assert all(
        (row.paragraph, row.notice) == (1, text)
        for row, text in zip(results, cases)
        if row.families
    )


def test_prediction_without_similar_template_is_unconfirmed(spark, classifier):
    docs_df = create_documents_df(
        spark, [(1, "The license is Apache 2.0, under which this version is licensed.")]
    )
    assert collect_row_counts(
        find_notices(docs_df, classifier), "family", "confirmed"
    ) == {("Apache", False): 1}
    assert collect_row_counts(
        scan_licenses(docs_df, classifier), "family", "unconfirmed"
    ) == {("unknown", 1): 1}


def test_detects_line_wrapped_notices_and_multiple_families(spark, classifier):
    wrapped_notice = "This Source Code Form is subject\nto the terms of the Mozilla\nPublic License, v. 2.0."
    text = f"All rights reserved.\n\n{wrapped_notice}"
    (row,) = scan_licenses(
        create_documents_df(spark, [(1, text)]), classifier, BLANK_LINE
    ).collect()
    assert (row.family, row.families, row.similarity) == (
        "MPL",
        ["MPL", "proprietary"],
        1.0,
    )


def test_reports_every_notice_in_paragraph(spark, classifier):
    notice_by_family = {family: text for family, _, text in reversed(NOTICES)}
    family_combos = [
        combo
        for size in (1, 2, 3)
        for combo in combinations(sorted(notice_by_family), size)
    ]
    rows = [
        (n, " ".join(notice_by_family[family] for family in combo))
        for n, combo in enumerate(family_combos)
    ]
    results = (
        scan_licenses(create_documents_df(spark, rows), classifier)
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(row.families) for row in results] == family_combos
    assert results[family_combos.index(("MIT", "proprietary"))].family == "MIT"


def test_edge_case_rows(spark, classifier):
    licensed_rows = [
        (7, "Released under the MIT License.\nReleased under the MIT License.")
    ] * 2
    licensed_rows.append(
        (None, f"{generate_text(3, 60_000)}\nReleased under the MIT License.")
    )
    result_df = scan_licenses(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS + licensed_rows), classifier
    )
    expected = Counter(
        [(n, "unknown", None) for n, _ in EDGE_CASE_DOCUMENTS]
        + [(7, "MIT", 0)] * 2
        + [(None, "MIT", 1)]
    )
    assert collect_row_counts(result_df, "doc_id", "family", "paragraph") == expected


def test_empty_table(spark):
    empty_df = create_documents_df(spark, [])
    assert scan_licenses(empty_df, train_classifier(empty_df)).count() == 0


def test_query_detects_license_notices(
    spark, generated_data, generated_texts, without_python_tasks
):
    markers = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General",
        "MIT": "MIT License",
    }
    markers["proprietary"] = "All rights reserved"
    expected = {
        doc_id: [family for family, marker in markers.items() if marker in text]
        for doc_id, text in generated_texts.items()
    }
    assert {
        row.doc_id: row.families
        for row in queries.license_scan(spark, generated_data).collect()
    } == expected
