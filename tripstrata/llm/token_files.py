"""Store a tokenized corpus as flat binary files that a training job can memory-map.

The corpus is a sequence of parts in ascending `doc_id` order. Each part has three little-endian files:

    <part>.tokens   concatenated token ids: uint16 if all ids fit, otherwise uint32
    <part>.offsets  uint64: the start offset of each document within the part, then the final end offset
    <part>.docs     int64: document ids; documents with a null id are sorted last and have no entry

The Parquet table `manifest` lists the parts with their global offsets in the corpus. Each task attempt
writes to unique file names and only committed attempts are recorded in the manifest, so orphaned files
from a lost executor are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain
from typing import Any
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstrata.llm.batches import to_binary_column, small_arrow_batches
from tripstrata.llm.documents import text_hash
from tripstrata.llm.tokenizing import BroadcastTokenizer, prepare_for_encoding
from tripstrata.sources import files
from tripstrata.sources.scratch import staged

_PARTS_SCHEMA = "partition long, place long, part string, width long, n_documents long, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_TOKENS_PER_BATCH = 1 << 20

_EncodedBatch = tuple[pa.RecordBatch, np.ndarray, np.ndarray]


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(path, safe=":/@").replace("s3a://", "s3://", 1))


def _write_part(
    encoded_batches: Iterator[_EncodedBatch], folder: str, width: int, part_tokens: int
) -> dict[str, Any]:
    """Write batches to a new part until it reaches `part_tokens` or the input is exhausted."""
    part_id = uuid4().hex
    filesystem, base_path = _resolve_filesystem(f"{folder}/parts/{part_id}")
    n_documents = n_tokens = 0
    with ExitStack() as stack:
        tokens_file, offsets_file, docs_file = (
            stack.enter_context(filesystem.open_output_stream(f"{base_path}.{ext}"))
            for ext in ("tokens", "offsets", "docs")
        )
        offsets_file.write(np.zeros(1, "<u8"))
        for batch, token_ids, offsets in encoded_batches:
            tokens_file.write(token_ids.astype(f"<u{width}"))
            offsets_file.write((offsets[1:] + n_tokens).astype("<u8"))
            docs_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_documents, n_tokens = n_documents + batch.num_rows, n_tokens + len(
                token_ids
            )
            if n_tokens >= part_tokens:
                break
    return {
        "part": part_id,
        "width": width,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer: BroadcastTokenizer,
    eos_token_id: int,
    part_tokens: int = 1 << 28,
) -> DataFrame:
    """Tokenize `docs_df` (doc_id, text), write the corpus to a new folder and return its manifest.

    Documents are range-partitioned by id, and each task streams its partition into parts of about
    `part_tokens` tokens. A prefix sum over the part sizes then gives each part its `first_token` and
    `first_document`. The folder must be accessible to pyarrow on every executor.

    A null or empty text produces only the EOS token, and long texts are never truncated or split. Every
    row is written, including duplicates; rows with the same id are ordered by text hash. Empty input
    produces no parts.
    """
    spark = docs_df.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a corpus")
    files.make_folder(spark, f"{folder}/parts")
    width = 2 if max(tokenizer.largest_id, eos_token_id) < 1 << 16 else 4

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = tokenizer.encode(batches, eos_token_id)
        for part_index, first_batch in enumerate(encoded_batches):
            metadata = _write_part(
                chain([first_batch], encoded_batches), folder, width, part_tokens
            )
            yield pa.RecordBatch.from_pylist(
                [
                    {"partition": TaskContext.get().partitionId(), "place": part_index}
                    | metadata
                ]
            )

    sort_keys = [F.col("doc_id").asc_nulls_last(), text_hash()]
    sorted_df = (
        prepare_for_encoding(docs_df)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with small_arrow_batches(spark), staged(
        sorted_df.mapInArrow(write_partition, _PARTS_SCHEMA)
    ) as parts_df:
        cumulative_window = Window.orderBy("partition", "place")
        global_offsets = {
            "first_token": F.sum("n_tokens").over(cumulative_window)
            - F.col("n_tokens"),
            "first_document": F.sum("n_documents").over(cumulative_window)
            - F.col("n_documents"),
        }
        parts_df.withColumns(global_offsets).drop("partition", "place").write.parquet(
            f"{folder}/manifest"
        )
    return spark.read.parquet(f"{folder}/manifest")


def _load_array(path: str, dtype: str) -> np.ndarray:
    """Load a file as an array, memory-mapping it on a local file system and downloading it otherwise."""
    filesystem, resolved_path = _resolve_filesystem(path)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with (
        pa.memory_map(resolved_path)
        if is_local
        else filesystem.open_input_file(resolved_path)
    ) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def open_part(
    folder: str, part_id: str, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a part's tokens, offsets and document ids. Document i is `tokens[offsets[i]:offsets[i + 1]]`."""
    base_path = f"{folder}/parts/{part_id}"
    return (
        _load_array(f"{base_path}.tokens", f"<u{width}"),
        _load_array(f"{base_path}.offsets", "<u8"),
        _load_array(f"{base_path}.docs", "<i8"),
    )


def _read_part(folder: str, entry: dict[str, Any]) -> Iterator[pa.RecordBatch]:
    tokens, offsets, non_null_ids = open_part(folder, entry["part"], entry["width"])
    if (len(tokens), len(offsets) - 1) != (entry["n_tokens"], entry["n_documents"]):
        raise ValueError(
            f"part {entry['part']} does not have the size that the manifest gives"
        )
    offsets = offsets.astype(np.int64)
    doc_ids = pa.concat_arrays(
        [
            pa.array(non_null_ids),
            pa.nulls(entry["n_documents"] - len(non_null_ids), pa.int64()),
        ]
    )
    start = 0
    while start < len(doc_ids):
        end = min(
            np.searchsorted(offsets, offsets[start] + _TOKENS_PER_BATCH), len(doc_ids)
        )
        batch_offsets = offsets[start : end + 1]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start:end],
                "start": batch_offsets[:-1] + entry["first_token"],
                "n_tokens": np.diff(batch_offsets),
                "ids": to_binary_column(
                    tokens[batch_offsets[0] : batch_offsets[-1]].astype("<u4"),
                    batch_offsets - batch_offsets[0],
                ),
            }
        )
        start = end


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, global `start` offset, `n_tokens` and `ids` (little-endian uint32)."""
    folder = files.qualify_path(spark, folder)
    manifest_df = spark.read.parquet(f"{folder}/manifest")

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_part(folder, entry)

    return manifest_df.repartition(max(1, manifest_df.count())).mapInArrow(
        read_parts, _DOCUMENTS_SCHEMA
    )
