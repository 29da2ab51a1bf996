"""Tokenize text inside Spark tasks using a `tokenizers` definition file."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripstrata.llm.batches import (
    to_binary_column,
    flatten_column,
    lengths_to_offsets,
    slice_batches,
)
from tripstrata.llm.documents import select_id_and_text

_SLICE_BYTES = 2 << 20
_REMEMBERED_WORDS = 200_000
_WORDS_PER_CALL = 200

_SPACES, _PUNCTUATION = b" \n", b".,;:!?"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def prepare_for_encoding(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, converting null text to empty and invalid UTF-8 to replacement characters."""
    return select_id_and_text(docs_df).withColumn("text", F.make_valid_utf8("text"))


def _byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _splits_at_words(config: dict) -> bool:
    """Return True if no token can span a word boundary found by `_word_offsets`."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or not token["content"].isascii()
            for token in added_tokens
        )
        and not any(
            set(token["content"].encode()) & set(_SPACES + _PUNCTUATION)
            for token in added_tokens
        )
    )


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level pre-tokenizer always splits.

    These are at text boundaries, between a visible character and whitespace, and between a letter and punctuation.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_visible = _byte_mask(range(0x21, 0x7F))
    is_two_byte_lead = _byte_mask(range(0xC3, 0xE0))
    is_letter = _byte_mask(byte for byte in range(128) if chr(byte).isalpha())
    space_offsets, punct_offsets = (
        np.flatnonzero(_byte_mask(chars)[data[2:]]) + 2
        for chars in (_SPACES, _PUNCTUATION)
    )
    is_boundary[space_offsets] = (
        is_visible[data[space_offsets - 1]] | is_two_byte_lead[data[space_offsets - 2]]
    )
    is_boundary[punct_offsets] = is_letter[data[punct_offsets - 1]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Caching encoder that produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    A byte-level tokenizer encodes each word independently, so token ids are cached per word, which is
    several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        self._by_word = _splits_at_words(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        if not self._by_word:
            token_ids = self._call(texts)
            return np.concatenate(token_ids), lengths_to_offsets(
                [len(sequence) for sequence in token_ids]
            )
        data, text_offsets = flatten_column(texts)
        word_offsets = _word_offsets(data, text_offsets)
        token_ids, token_offsets = flatten_column(
            self._look_up(to_binary_column(data, word_offsets))
        )
        return token_ids, token_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _call(self, texts: pa.Array) -> list[np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        return [
            np.array(encode([text], add_special_tokens=False)[0].ids, np.uint32)
            for text in texts.to_pylist()
        ]

    def _look_up(self, words: pa.Array) -> pa.Array:
        n_cached = min(len(self._words), _REMEMBERED_WORDS)
        dict_encoded = pa.concat_arrays(
            [self._words[:n_cached], words]
        ).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._word_ids = pa.concat_arrays(
            [self._word_ids[:n_cached], self._encode_words(self._words[n_cached:])]
        )
        return self._word_ids.take(dict_encoded.indices[n_cached:])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, word_offsets = flatten_column(words)
        # Concatenate adjacent words only where the tokenizer will split them again.
        forced_splits = np.setdiff1d(
            word_offsets, _word_offsets(data, word_offsets[:1]), assume_unique=True
        )
        chunks = to_binary_column(
            data, np.union1d(forced_splits, word_offsets[::_WORDS_PER_CALL])
        ).cast(pa.string())
        token_ids = np.concatenate([np.empty(0, np.uint32), *self._call(chunks)])
        # Byte-level tokens use one character per byte, so word boundaries can be recovered from token lengths.
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids]), word_offsets
        )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), token_ids)


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A tokenizer broadcast once to each executor. The broadcast size scales with the vocabulary."""

    settings: Broadcast
    largest_id: int

    @staticmethod
    def load(
        spark: SparkSession, path: str, special_as_text: bool = False
    ) -> BroadcastTokenizer:
        """Load and broadcast a local tokenizer file. With `special_as_text`, special tokens are encoded as plain text."""
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        max_token_id = max(Tokenizer.from_str(tokenizer_json).get_vocab().values())
        return BroadcastTokenizer(
            spark.sparkContext.broadcast(
                {"arguments": (tokenizer_json, special_as_text)}
            ),
            max_token_id,
        )

    def encode(
        self, batches: Iterable[pa.RecordBatch], eos_token_id: int
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield (batch slice, token ids, offsets) inside a task, appending `eos_token_id` to each encoded `text`."""
        # Disable tokenizer threading, since Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        worker_state = self.settings.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(*worker_state["arguments"])
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            token_ids, offsets = worker_state["encoder"].encode(batch["text"])
            yield batch, np.insert(
                token_ids, offsets[1:], eos_token_id
            ), offsets + np.arange(len(offsets))
