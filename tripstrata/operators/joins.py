"""Joins against lookup tables and key lists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tripstrata.functions.quoting import quote_identifier

BROADCAST_LIMIT_BYTES = 64 << 20

# Per-row overhead of a broadcast hash table, excluding column values.
_ROW_OVERHEAD_BYTES = 56


def _variable_size_sql(field: StructField) -> str:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"coalesce(octet_length({quote_identifier(field.name)}), 0)"
    if isinstance(field.dataType, (ArrayType, MapType, StructType, VariantType)):
        return f"coalesce(octet_length(to_json({quote_identifier(field.name)})), 0)"
    return "0"


def broadcast_bytes(df: DataFrame) -> str:
    """Return a SQL aggregate expression that estimates the broadcast size of `df` in bytes."""
    fixed_bytes = _ROW_OVERHEAD_BYTES + 8 * len(df.columns)
    row_bytes_sql = " + ".join([f"{fixed_bytes}L", *map(_variable_size_sql, df.schema)])
    return f"coalesce(sum({row_bytes_sql}), 0)"


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES, size: int | None = None
) -> DataFrame:
    """Add a broadcast hint to `df` if its estimated size is within `limit_bytes`.

    A larger DataFrame is returned unchanged. It then uses a shuffle join, where adaptive query execution
    splits the other side's skewed keys across tasks. Estimating the size executes the plan, so stage an
    expensive one first, or pass a `size` computed with `broadcast_bytes` in another pass.
    """
    if size is None:
        size = df.selectExpr(broadcast_bytes(df)).first()[0]
    return F.broadcast(df) if size <= limit_bytes else df


def enrich(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    lookup_key: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Left join columns from a lookup table; `columns` maps each new name to a SQL expression over `lookup_df`.

    All input rows are preserved: a null or unmatched join key produces nulls. Duplicate lookup keys
    fan out the matching rows; use `validation.require_unique` to guard against this.
    """
    select_exprs = [
        f"{expression} AS {quote_identifier(name)}"
        for name, expression in columns.items()
    ]
    projected_df = lookup_df.selectExpr(
        f"{quote_identifier(lookup_key)} AS _lookup_key", *select_exprs
    )
    return df.join(
        projected_df, F.expr(f"{quote_identifier(join_key)} = _lookup_key"), "left"
    ).drop("_lookup_key")


def join_segments(
    df: DataFrame, segments_df: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its segment using null-safe equality, so null is treated as its own segment.

    `segments_df` must be a saved or staged DataFrame with one row per segment.
    """
    aliases = {name: f"_segment_{index}" for index, name in enumerate(by)}
    join_condition = " AND ".join(
        f"{quote_identifier(name)} <=> {alias}" for name, alias in aliases.items()
    )
    renamed_df = broadcast_if_small(segments_df.withColumnsRenamed(aliases))
    return df.join(renamed_df, F.expr(join_condition), how).drop(*aliases.values())
