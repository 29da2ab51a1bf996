"""Small test corpora and related helpers. All text is synthetic."""

from __future__ import annotations

import random
import struct
import zlib
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tripstrata.llm.queries import TOKENIZER
from tripstrata.llm.tokenizing import get_tokenizer_path

_SYLLABLES = ["ba", "do", "fi", "gu", "ka", "le", "mo", "né", "pu", "ri", "so", "tü"]
WORDS = [
    first + second + third
    for third in ("", "n", "s")
    for first in _SYLLABLES
    for second in _SYLLABLES
]

# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "text_hash name row key bucket rows count kept keep_id fingerprint root shard slot size group length piece ids "
    "words model tokens perplexity family paragraph score item host path rule verdict example end shared_id listed"
).split()


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate sentences with Zipf-distributed word frequencies."""
    sampled_words = random.Random(seed).choices(
        WORDS, [1 / rank for rank in range(1, len(WORDS) + 1)], k=num_words
    )
    return " ".join(
        word + "." * (index % 9 == 8) for index, word in enumerate(sampled_words)
    )


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (5, "Two\u00a0words ÉÀ 日本語 🙂\x00"),
    (6, generate_text(6)),
    (6, generate_text(6)),
    (7, generate_text(7)),
    (7, generate_text(70)),
    (8, generate_text(6).replace(" ", " \r\n ")),
    (-9, generate_text(9, 60_000)),
    (None, generate_text(7)),
    (None, generate_text(10)),
    (None, generate_text(10)),
    (None, None),
]


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that exercise column name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMNS
        if name not in arrow_schema.names
    }
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string")


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def by_id(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders null IDs last."""
    return doc_id is None, doc_id or 0


@cache
def plain_tokenizer(name: str = TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(text: str | None, eos_id: int) -> list[int]:
    return [*plain_tokenizer().encode(text or "", add_special_tokens=False).ids, eos_id]


def packed(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def checksum(ids: Sequence[int]) -> int:
    return zlib.crc32(packed(ids))


def generate_long_texts() -> list[str]:
    """Generate 60 texts totaling 6 MB, each with a unique first word."""
    return [f"{index} {'x' * 100_000}" for index in range(60)]


def get_training_first_words(texts: list[str]) -> set[str]:
    """Return the first word of each training text, excluding the 25% held out to calibrate the quality threshold."""
    return {
        text.split()[0]
        for text in texts
        if (xxhash.xxh64_intdigest(text.encode(), 42) / 2**64 + 0.5) % 1 < 0.75
    }
