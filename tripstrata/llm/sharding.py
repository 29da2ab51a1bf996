"""Size-balanced sharding using longest-processing-time scheduling (Graham, 1969)."""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.llm.numbering import number_rows
from tripstrata.sources.scratch import stage

_PLAN_COLUMNS = ("weight", "first_rank", "end_rank", "shard")


def _plan_shard_assignments(
    histogram: Iterable[tuple[int, int]], num_shards: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the range of group ranks assigned to each shard for every weight, in descending weight order."""
    load_heap = [(0, shard) for shard in range(num_shards)]
    for weight, remaining_groups in histogram:
        groups_per_shard: Counter[int] = Counter()
        while remaining_groups:
            load, shard = load_heap[0]
            # One-at-a-time assignment would give the least-loaded shard at least this many groups, so batch them.
            group_count = -(-remaining_groups // num_shards)
            heapq.heapreplace(load_heap, (load + group_count * weight, shard))
            groups_per_shard[shard] += group_count
            remaining_groups -= group_count
        rank = 0
        for shard, group_count in groups_per_shard.items():
            yield weight, rank, rank + group_count, shard
            rank += group_count


def _assign_groups_to_shards(groups: DataFrame, num_shards: int) -> DataFrame:
    histogram = (
        groups.groupBy("weight").count().toArrow().sort_by([("weight", "descending")])
    )
    counts = zip(
        histogram["weight"].to_pylist(), histogram["count"].to_pylist(), strict=True
    )
    plan_rows = np.fromiter(
        _plan_shard_assignments(counts, num_shards),
        np.dtype((np.int64, len(_PLAN_COLUMNS))),
    )
    plan = groups.sparkSession.createDataFrame(
        pa.table(list(plan_rows.T.copy()), names=_PLAN_COLUMNS)
    )
    ranked = number_rows(groups, "weight", ["group"], "rank")
    assigned = (
        stage(ranked)
        .join(plan, "weight")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    return assigned.select("group", F.col("shard").cast("int"))


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    group_key: Column,
    size: Column,
    **extra_cols: Column,
) -> DataFrame:
    """Return each row's `shard` and `slot` (its consecutive index in the shard), along with `size` and `extra_cols`.

    Rows with the same `group_key` share a shard. A min-heap assigns groups, largest first, to the least-loaded shard.
    Groups of equal weight are interchangeable, so the heap needs only the weight histogram, which has
    at most sqrt(2 * total size) entries; Spark ranks the groups of each weight and joins them to their shards.
    The resulting loads are identical to assigning the groups one at a time.

    Null keys form their own group, and a null size counts as 0. Ties go to the lowest-numbered
    shard. Duplicate rows each get a slot. Groups are never split, even if they exceed the average shard size.
    Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    payload = F.struct(
        *[value.alias(name) for name, value in extra_cols.items()],
        size.cast("long").alias("size"),
    )
    members = stage(rows.select(group_key.alias("member_of"), payload.alias("row")))
    weight = F.coalesce(F.sum("row.size"), F.lit(0)).alias("weight")
    groups = stage(members.groupBy(F.col("member_of").alias("group")).agg(weight))
    assigned = members.join(
        _assign_groups_to_shards(groups, num_shards),
        F.col("member_of").eqNullSafe(F.col("group")),
    )
    return number_rows(
        stage(assigned.select("row", "shard")), "shard", ["row"], "slot"
    ).select("row.*", "shard", "slot")


def shard_documents(
    docs: DataFrame, num_shards: int, **extra_cols: Column
) -> DataFrame:
    """Apply `assign_shards` to `docs` (doc_id, text), keeping identical texts in the same shard.

    A document's size is its UTF-8 byte length plus 1 for a separator; null text is treated as empty. Pass
    `text=col("text")` to include the text in the output.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(text, 256))
    return assign_shards(
        docs,
        num_shards,
        digest,
        F.octet_length(text) + 1,
        doc_id=F.col("doc_id"),
        **extra_cols,
    )


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write assigned rows as Parquet partitioned by `shard=<n>`, with file names and rows in slot order."""
    sorted_df = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
