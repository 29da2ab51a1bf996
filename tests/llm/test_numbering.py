"""Test that row numbers are contiguous and deterministic across task retries."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpus import collect_row_counts, create_df
from tripstrata.llm.numbering import number_rows


def test_numbering_of_duplicate_keys_is_independent_of_input_order(spark):
    rows = [(n % 2, None if n % 3 == 0 else n % 5, n) for n in range(200)]
    pieces_df = create_df(spark, rows, "length long, doc_id long, serial long")
    ascending_df, descending_df = (
        number_rows(
            pieces_df.coalesce(1).sortWithinPartitions(order).checkpoint(),
            "length",
            ["doc_id"],
            "n",
            ["serial"],
        )
        for order in (F.asc("serial"), F.desc("serial"))
    )
    assert collect_row_counts(ascending_df, "length", "n") == Counter(
        (length, n) for length in (0, 1) for n in range(100)
    )
    assert collect_row_counts(ascending_df, "serial", "n") == collect_row_counts(
        descending_df, "serial", "n"
    )
