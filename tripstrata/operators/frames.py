"""Helpers for creating DataFrames and aligning their schemas."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tripstrata.functions.quoting import quote_identifiers

_MAX_SKETCH_TASKS = 8192


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame for a job report without starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema. The optimizer prunes it from any query plan."""
    return spark.range(0).select(F.inline(F.lit(None).cast(ArrayType(schema)))).limit(0)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match `schema`, filling missing columns with null."""
    aligned_df = df.to(schema.toNullable())
    return aligned_df.selectExpr(*quote_identifiers(aligned_df.columns))


def struct_array(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Build an array column with one struct per mapping.

    When built from aggregates and expanded with `inline`, it produces a multi-row report in a single
    pass over the data. Every row is present even if the input is empty.
    """
    return F.array(
        *[F.struct(*[value.alias(name) for name, value in row.items()]) for row in rows]
    )


def aggregate_to_rows(df: DataFrame, rows: Iterable[Mapping[str, Column]]) -> DataFrame:
    """Return one row per mapping of column names to aggregates, all computed in a single pass."""
    return df.agg(struct_array(rows).alias("lines")).select(F.inline("lines"))


def coalesce_for_sketch(df: DataFrame) -> DataFrame:
    """Cap the number of partitions before a sketch aggregation, without a shuffle.

    Each task builds its own sketch and a single task merges them all. With one task per file on a very
    large table, that merge would take longer than the scan.
    """
    return df.coalesce(_MAX_SKETCH_TASKS)
