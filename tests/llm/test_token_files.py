"""Test token IDs against the reference tokenizer, and token files with write/read round trips."""

from __future__ import annotations

from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    by_id,
    checksum,
    create_documents_df,
    packed,
    reference_token_ids,
    plain_tokenizer,
    generate_text,
)
from tripstrata.llm import queries, tokenizing
from tripstrata.llm.token_files import read_token_files, write_token_files
from tripstrata.llm.tokenizing import Encoder, BroadcastTokenizer, get_tokenizer_path

FRAGMENTS = [
    *" \n\t\r.,!?'é×日🙂\u00a0\u0085\u2029\u3000\x00\x1c1",
    "the",
    "'s",
    "  ",
    "\n\n",
    "<|endoftext|>",
]


@cache
def encoder(name: str = queries.TOKENIZER, special_as_text: bool = False) -> Encoder:
    return Encoder(Path(get_tokenizer_path(name)).read_text(), special_as_text)


def encode_texts(text_encoder: Encoder, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = text_encoder.encode(pa.array(texts, pa.string()))
    return [token_ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_word_cache_preserves_token_ids(name, texts):
    expected = [
        plain_tokenizer(name).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert encode_texts(encoder(name), texts) == expected


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 20)
    for seed in range(4):
        assert encode_texts(encoder(), [generate_text(seed)]) == [
            reference_token_ids(generate_text(seed), 0)[:-1]
        ]


def test_special_tokens_can_be_encoded_as_text():
    assert encode_texts(encoder(), ["<|endoftext|>"]) == [[50256]]
    assert (
        50256 not in encode_texts(encoder(special_as_text=True), ["a <|endoftext|>"])[0]
    )


@pytest.mark.parametrize(("end_id", "width"), [(0, 2), (70_000, 4)])
def test_edge_case_documents_round_trip_in_id_order(
    spark, tokenizer, tmp_path, end_id, width
):
    output_dir = tmp_path / "with space"
    manifest_df = write_token_files(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS),
        str(output_dir),
        tokenizer,
        end_id,
    )
    rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert [row.doc_id for row in rows] == sorted(
        (doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS), key=by_id
    )
    expected = Counter(
        (doc_id, packed(reference_token_ids(text, end_id)))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert Counter((row.doc_id, row.ids) for row in rows) == expected
    parts = manifest_df.orderBy("first_token").collect()
    token_stream = np.concatenate(
        [
            np.memmap(output_dir / "parts" / f"{part.part}.tokens", f"<u{width}", "r")
            for part in parts
        ]
    )
    assert all(
        packed(token_stream[row.start : row.start + row.n_tokens]) == row.ids
        for row in rows
    )


def test_files_from_failed_task_attempts_are_ignored(spark, tokenizer, tmp_path):
    class FailOnceTokenizer(BroadcastTokenizer):
        def encode(self, batches, end_id):
            single_row_batches = (
                batch.slice(row_index, 1)
                for batch in batches
                for row_index in range(batch.num_rows)
            )
            yield from BroadcastTokenizer.encode(self, single_row_batches, end_id)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")

    rows = [(doc_id, generate_text(doc_id)) for doc_id in range(12)]
    failing_tokenizer = FailOnceTokenizer(tokenizer.settings, tokenizer.largest_id)
    manifest_df = write_token_files(
        create_documents_df(spark, rows),
        str(tmp_path),
        failing_tokenizer,
        0,
        part_tokens=400,
    )
    assert 2 < manifest_df.count() < len(list(tmp_path.glob("parts/*.tokens")))
    encoded_docs = [reference_token_ids(text, 0) for _, text in rows]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (doc_id, start, len(token_ids), packed(token_ids))
        for doc_id, (token_ids, start) in enumerate(zip(encoded_docs, offsets))
    ]
    assert (
        sorted(map(tuple, read_token_files(spark, str(tmp_path)).collect())) == expected
    )


def test_rejects_overwrites_and_corrupt_files(spark, tokenizer, tmp_path):
    docs_df = create_documents_df(spark, [(1, generate_text(1))])
    write_token_files(docs_df, str(tmp_path), tokenizer, 0)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), tokenizer, 0)
    next(tmp_path.glob("parts/*.tokens")).write_bytes(b"\0\0")
    with pytest.raises(PythonException, match="manifest"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_table(spark, tokenizer, tmp_path):
    assert (
        write_token_files(
            create_documents_df(spark, []), str(tmp_path), tokenizer, 0
        ).count()
        == 0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_query_matches_reference_tokenizer(spark, generated_data, generated_texts):
    encoded_docs = [reference_token_ids(text, 0) for text in generated_texts.values()]
    expected = zip(
        generated_texts,
        accumulate(map(len, encoded_docs), initial=0),
        map(len, encoded_docs),
        map(checksum, encoded_docs),
    )
    assert sorted(
        map(tuple, queries.token_files(spark, generated_data).collect())
    ) == list(expected)
