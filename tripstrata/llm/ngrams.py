"""64-bit hash keys for words and n-grams, computed identically in Spark and NumPy.

A word's key is its XXH64 hash. An n-gram's key is its prefix's key, rotated left and XORed with its last word's key.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_ROTATION = 21


def match_keys(text: Column, pattern: str) -> Column:
    """Return the hash key of every regex match, in order."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda word: F.xxhash64(word),
    )


def word_keys(text: Column) -> Column:
    """Return the keys of the lowercased alphanumeric tokens in `text`, or an empty array if it is null."""
    return match_keys(F.lower(F.coalesce(text, F.lit(""))), r"[\p{L}\p{N}\p{M}]+")


def extend(gram: Column, word: Column) -> Column:
    """Return the key of the n-gram formed by appending `word` to `gram`."""
    return (
        F.shiftleft(gram, _ROTATION)
        .bitwiseOR(F.shiftrightunsigned(gram, 64 - _ROTATION))
        .bitwiseXOR(word)
    )


def extend_all(grams: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Compute `extend` element-wise for NumPy arrays of signed 64-bit keys."""
    unsigned = grams.view(np.uint64)
    return (unsigned << _ROTATION | unsigned >> 64 - _ROTATION).view(np.int64) ^ words


def bigram_keys(words: Column) -> Column:
    """Return the keys of all bigrams in an array of word keys."""
    num_bigrams = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(
        F.slice(words, 1, num_bigrams), F.slice(words, 2, num_bigrams), extend
    )
