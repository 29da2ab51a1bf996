"""Bloom filtering to separate definite non-matches from the few candidate matches without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.sources.scratch import stage

_WORD_INDEX_EXPR = f"_hash & {(1 << 20) - 1}"
_BIT_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (32, 38, 44)
)


class BloomFilter:
    """A Bloom filter over a column of 64-bit hashes, stored as a table of at most 2^20 words.

    The size limit keeps it broadcastable for any input, but the false positive rate rises with tens of
    millions of hashes.
    """

    def __init__(self, hashes_df: DataFrame):
        grouped_by_word = hashes_df.toDF("_hash").groupBy(
            F.expr(f"{_WORD_INDEX_EXPR} AS _word")
        )
        self._words = F.broadcast(
            stage(grouped_by_word.agg(F.expr(f"bit_or({_BIT_MASK_EXPR}) AS _bits")))
        )

    def split(self, df: DataFrame, hash_expr: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into definite non-matches and candidate matches, which still need an exact comparison."""
        probed_df = df.withColumn("_hash", hash_expr).join(
            self._words, F.expr(f"({_WORD_INDEX_EXPR}) = _word"), "left"
        )
        might_contain = F.expr(f"(({_BIT_MASK_EXPR}) & ~coalesce(_bits, 0L)) = 0")
        unmatched_df, candidates_df = (
            probed_df.filter(condition).drop("_hash", "_word", "_bits")
            for condition in (~might_contain, might_contain)
        )
        return unmatched_df, candidates_df
