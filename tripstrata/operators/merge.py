"""Merge changed rows into a table and compare table snapshots.

Join keys use null-safe equality. This also prevents a downstream aggregation from reusing the join's
partitioning, which would stop adaptive query execution from splitting a skewed key across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from tripstrata.functions.quoting import quote_identifiers
from tripstrata.operators.dedup import get_latest_per_key
from tripstrata.operators.frames import conform_to_schema, union_by_name
from tripstrata.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    broadcast_bytes,
    broadcast_if_small,
)
from tripstrata.operators.screening import BloomFilter


def _join(
    rows: DataFrame,
    other_df: DataFrame,
    key: Sequence[str],
    how: str,
    condition: str = "true",
) -> DataFrame:
    key_condition = " AND ".join(
        f"own.{name} <=> other.{name}" for name in quote_identifiers(key)
    )
    return rows.alias("own").join(
        other_df.alias("other"), F.expr(f"{key_condition} AND {condition}"), how
    )


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is in `keys_df`. The columns of `keys_df` form the join key."""
    return _join(rows, keys_df, keys_df.columns, "left_semi")


def anti_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is not in `keys_df`. The columns of `keys_df` form the join key."""
    return _join(rows, keys_df, keys_df.columns, "left_anti")


def flag_matching_keys(rows: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean `flag_col` for whether each row's key is in `keys_df`, whose columns form the join key."""
    joined_df = _join(
        rows,
        keys_df.distinct().withColumn("_listed", F.lit(True)),
        keys_df.columns,
        "left",
    )
    return joined_df.select("own.*", F.isnotnull("other._listed").alias(flag_col))


class RowSelector(NamedTuple):
    """Complementary DataFrame filters: `chosen` returns the matching rows and `others` returns the rest.

    If `others` needs a shuffle, `others_apart` returns its rows in two parts: those that skip the shuffle and the rest.
    """

    chosen: Callable[[DataFrame], DataFrame]
    others: Callable[[DataFrame], DataFrame]
    others_apart: Callable[[DataFrame], tuple[DataFrame, DataFrame]] | None = None


ALL_ROWS = RowSelector(lambda rows: rows, lambda rows: rows.limit(0))


def select_where(condition: Column) -> RowSelector:
    """Build a selector for the rows where `condition` is true."""
    return RowSelector(
        lambda rows: rows.filter(condition),
        lambda rows: rows.filter(~condition.eqNullSafe(True)),
    )


def _select_keys_with_prefilter(
    keys_df: DataFrame, range_filter: Column
) -> RowSelector:
    key_hash = F.xxhash64(*quote_identifiers(keys_df.columns))
    bloom_filter = BloomFilter(keys_df.select(key_hash))

    def split_by_bloom_filter(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        # Equal values of different types hash differently, so the filter only applies when key types match.
        types_match = (
            rows.select(*quote_identifiers(keys_df.columns)).dtypes == keys_df.dtypes
        )
        return (
            bloom_filter.split(rows, key_hash) if types_match else (rows.limit(0), rows)
        )

    def select_matched(rows: DataFrame) -> DataFrame:
        return semi_join(split_by_bloom_filter(rows.filter(range_filter))[1], keys_df)

    def split_unmatched(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        unmatched_df, candidates_df = split_by_bloom_filter(rows)
        return unmatched_df, anti_join(candidates_df, keys_df)

    return RowSelector(
        select_matched,
        lambda rows: union_by_name(split_unmatched(rows)),
        split_unmatched,
    )


def listed(keys_df: DataFrame) -> RowSelector:
    """Build a selector for the rows matching the distinct keys in `keys_df`.

    The min and max key values are pushed down to the scan as literals. If the keys are too large to
    broadcast, only the rows that pass a Bloom filter of the keys are shuffled for the join.
    """
    range_cols = quote_identifiers(
        field.name
        for field in keys_df.schema
        if isinstance(field.dataType, (IntegralType, StringType))
    )
    bounds_exprs = (
        f"struct(min({name}), max({name}), bool_or({name} IS NULL))"
        for name in range_cols
    )
    size_bytes, *bounds = keys_df.selectExpr(
        broadcast_bytes(keys_df), *bounds_exprs
    ).first()
    range_filter = F.lit(True)
    for name, (low, high, has_null) in zip(range_cols, bounds):
        in_range = F.col(name).between(low, high)
        range_filter &= in_range | F.isnull(name) if has_null else in_range
    if size_bytes > BROADCAST_LIMIT_BYTES:
        return _select_keys_with_prefilter(keys_df, range_filter)
    broadcast_df = broadcast_if_small(keys_df, size=size_bytes)
    return RowSelector(
        lambda rows: semi_join(rows.filter(range_filter), broadcast_df),
        lambda rows: anti_join(rows, broadcast_df),
    )


def replace_keys(
    target_df: DataFrame, keys_df: DataFrame, replacements_df: DataFrame
) -> DataFrame:
    """Remove the target rows matching `keys_df` and append the replacements, conformed to the target schema."""
    return anti_join(target_df, keys_df).union(
        conform_to_schema(replacements_df, target_df.schema)
    )


def filter_newer_updates(
    updates: DataFrame,
    existing_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the updates that are newer by `order_by` than every existing row with the same key. Nulls sort first."""
    update_order, existing_order = (
        ", ".join(f"{alias}.{name}" for name in quote_identifiers(order_by))
        for alias in ("own", "other")
    )
    return _join(
        updates,
        existing_df,
        key,
        "left_anti",
        f"struct({existing_order}) >= struct({update_order})",
    )


def upsert(
    target_df: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Upsert each key's latest update by `order_by`, replacing all target rows with that key or inserting it if new."""
    return replace_keys(
        target_df,
        updates.select(*key).distinct(),
        get_latest_per_key(updates, key, order_by),
    )


def compare_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row of two snapshots with its occurrence counts, `rows_before` and `rows_after`."""
    columns = quote_identifiers(before.columns)
    combined_df = before.selectExpr(*columns, "true AS _old").union(
        after.selectExpr(*columns, "false AS _old")
    )
    return combined_df.groupBy(*columns).agg(
        F.expr("count_if(_old) AS rows_before"),
        F.expr("count_if(NOT _old) AS rows_after"),
    )
