"""Consecutive row numbering within arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(
    df: DataFrame,
    group_col: str,
    key_cols: Sequence[str],
    output_col: str,
    ties: Sequence[str] = (),
    num_buckets: int = 4096,
) -> DataFrame:
    """Number the rows of each group from 0, in an order that depends only on `key_cols`.

    Each group is hashed into buckets that are numbered independently and offset by a prefix sum of bucket
    sizes, so no task has to process a whole group. `df` is read twice, and `group_col` must not contain nulls.

    If distinct rows can share a key, the `ties` columns must break the tie. Otherwise a task retried after
    an executor loss may swap their numbers while downstream tasks still use the original ones.
    """
    bucketed = df.withColumn("_cell", F.pmod(F.xxhash64(*key_cols), F.lit(num_buckets)))
    cumulative_window = Window.partitionBy(group_col).orderBy("_cell")
    offsets = bucketed.groupBy(group_col, "_cell").count()
    offsets = offsets.select(
        group_col,
        "_cell",
        (F.sum("count").over(cumulative_window) - F.col("count")).alias("_base"),
    )
    index_in_bucket = (
        F.row_number().over(
            Window.partitionBy(group_col, "_cell").orderBy(*key_cols, *ties)
        )
        - 1
    )
    return (
        bucketed.join(offsets, [group_col, "_cell"])
        .withColumn(output_col, F.col("_base") + index_in_bucket)
        .drop("_cell", "_base")
    )
