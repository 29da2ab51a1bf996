"""Test SimHash fingerprints and connected components against a brute-force, all-pairs reference."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    by_id,
    create_documents_df,
    create_df,
    generate_text,
)
from tripstrata.llm import queries
from tripstrata.llm.components import find_connected_components
from tripstrata.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    group_fingerprints,
    find_near_duplicates,
)
from tripstrata.sources.scratch import stage


def reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_components(
    rows: list[tuple[int | None, int]], max_distance: int
) -> list[int | None]:
    fingerprints = np.array([fingerprint for _, fingerprint in rows], np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    ids = sorted((doc_id for doc_id, _ in rows), key=by_id)
    labels = np.array([ids.index(doc_id) for doc_id, _ in rows])
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(ids)).min(axis=1), labels
    ):
        labels = min_labels
    return [ids[label] for label in labels]


def test_deduplicates_edge_case_documents(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, generate_text(20, 3000)),
        (21, generate_text(20, 3000) + " more"),
        (22, "one"),
    ]
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = reference_components(fingerprints, 3)
    assert components[-3:] == [20, 20, 4]
    docs_df = create_documents_df(spark, rows)
    expected = Counter(
        (doc_id, to_signed_int64(value), root)
        for (doc_id, value), root in zip(fingerprints, components)
    )
    assert (
        collect_row_counts(
            find_near_duplicates(docs_df), "doc_id", "fingerprint", "component_id"
        )
        == expected
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df, "doc_id") == Counter(
        [(1,), (4,), (5,), (6,), (7,), (7,), (-9,), (None,), (20,)]
    )


@pytest.mark.parametrize("size", [1, 3, 5])
def test_long_text_fingerprints_match_reference(spark, size):
    texts = [
        generate_text(1, 140_000),
        "É\u0085É\x1cb\x0bc\x0cd\u2003E",
        "x" * 200_000 + " y",
        "a" + " " * 200_000 + "b",
    ]
    texts += [" " * padding + "Né pu Tü" for padding in range(65_526, 65_537)]
    expected = Counter(
        (doc_id, to_signed_int64(reference_fingerprint(text, size)))
        for doc_id, text in enumerate(texts)
    )
    assert (
        collect_row_counts(
            compute_fingerprints(create_documents_df(spark, enumerate(texts)), size),
            "doc_id",
            "fingerprint",
        )
        == expected
    )


@pytest.mark.parametrize(("distance", "bucket_limit"), [(3, 9), (1, 40), (0, 2)])
def test_oversized_buckets_preserve_connected_components(spark, distance, bucket_limit):
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    cluster_center = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(40):
        chain.append(flip_random_bits(chain[-1], distance))
    fingerprints = (
        [flip_random_bits(cluster_center, rng.randint(0, 6)) for _ in range(400)]
        + chain
        + [rng.getrandbits(64) for _ in range(50)]
    )
    rng.shuffle(fingerprints)
    rows = list(enumerate(fingerprints))
    fingerprints_df = create_df(
        spark,
        [(doc_id, 0, to_signed_int64(value)) for doc_id, value in rows],
        "doc_id long, text_hash long, fingerprint long",
    )
    grouped_df = group_fingerprints(
        stage(fingerprints_df.select("doc_id", "text_hash", "fingerprint")),
        distance,
        bucket_limit,
    )
    assert collect_row_counts(grouped_df, "doc_id", "component_id") == Counter(
        enumerate(reference_components(rows, distance))
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(500, 600)),
        (1000, 1000),
        (500, 900),
    ]
    expected = [
        *((node, 0) for node in range(1, 100)),
        *((node, 500) for node in [*range(501, 600), 900]),
    ]
    assert collect_row_counts(
        find_connected_components(create_df(spark, edges, "a long, b long")),
        "node",
        "root",
    ) == Counter(expected)


def test_empty_table(spark):
    assert (
        find_near_duplicates(create_documents_df(spark, [])).count()
        == drop_near_duplicates(create_documents_df(spark, [])).count()
        == 0
    )


def test_query_matches_brute_force_reference(spark, generated_data, generated_texts):
    fingerprints = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in generated_texts.items()
    ]
    expected = Counter(
        (doc_id, f"{value:016x}", root)
        for (doc_id, value), root in zip(
            fingerprints, reference_components(fingerprints, 3)
        )
    )
    assert (
        collect_row_counts(
            queries.simhash_dedup(spark, generated_data),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )
