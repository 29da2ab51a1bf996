"""Table profiling. Each profile scans the table once and aggregates before shuffling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from tripstrata.functions.numbers import finite_or_null, percent, sum_if
from tripstrata.functions.quoting import (
    quote_identifiers,
    quote_literal,
    quote_identifier,
)
from tripstrata.operators.frames import (
    aggregate_to_rows,
    coalesce_for_sketch,
    create_report_df,
)
from tripstrata.operators.quantiles import exact_quantiles_by, get_segment_quantiles
from tripstrata.operators.rules import Rule
from tripstrata.sources.scratch import stage

# 2^15 HyperLogLog registers give a standard error of 0.6%.
_CARDINALITY_BITS = 15

_TEXT_STATISTICS_SCHEMA = (
    "array<struct<column_name: string, value_count: bigint, blank_count: bigint, padded_count: bigint,"
    " max_length: int, min_value: string, max_value: string>>"
)


def column_types(df: DataFrame) -> DataFrame:
    """Return the name and data type of each column without reading any data."""
    return create_report_df(
        df.sparkSession, df.dtypes, "column_name string, data_type string"
    )


def shape_measures(df: DataFrame) -> list[Column]:
    """Return aggregate expressions for `row_count` and `column_count`."""
    return [
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
    ]


def range_measures(column: str, label: str) -> list[Column]:
    """Return the `min_<label>` and `max_<label>` aggregate expressions for a column."""
    return [
        F.min(quote_identifier(column)).alias(f"min_{label}"),
        F.max(quote_identifier(column)).alias(f"max_{label}"),
    ]


def count_measures(conditions: Mapping[str, Column]) -> list[Column]:
    """Return one count expression per named condition. A row can count towards multiple conditions."""
    return [F.count_if(condition).alias(name) for name, condition in conditions.items()]


def _null_counts(df: DataFrame) -> Column:
    count_exprs = (
        f"count(*) - count({quote_identifier(name)}) AS {quote_identifier(name)}"
        for name in df.columns
    )
    return F.expr(f"struct({', '.join(count_exprs)}) AS nulls")


def null_counts(df: DataFrame) -> DataFrame:
    """Return a single row with each column's null count. NaN and empty strings do not count as null."""
    return df.agg(_null_counts(df)).select("nulls.*")


def _columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def column_statistics(df: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of each numeric column's finite values.

    NaN and infinite values are counted separately, since a single one would invalidate the column's statistics.
    """
    numeric_columns = _columns_of_type(df, NumericType)
    # Unpivoting needs only six aggregates in total. Six per column would be too wide for code generation.
    casts_sql = ", ".join(
        f"CAST({quote_identifier(name)} AS DOUBLE)" for name in numeric_columns
    )
    unpivoted_df = df.selectExpr(
        f"posexplode(CAST(array({casts_sql}) AS ARRAY<DOUBLE>)) AS (place, cell)"
    )
    placeholder_df = df.sparkSession.range(
        len(numeric_columns), numPartitions=1
    ).selectExpr("CAST(id AS INT)", "NULL")
    return (
        unpivoted_df.union(placeholder_df)
        .withColumn("value", finite_or_null("cell"))
        .groupBy("place")
        .agg(
            F.lit(numeric_columns)
            .cast("array<string>")[F.col("place")]
            .alias("column_name"),
            F.count("value").alias("value_count"),
            (F.count("cell") - F.count("value")).alias("non_finite_count"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("stddev"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .drop("place")
    )


def text_statistics(df: DataFrame) -> DataFrame:
    """Profile each string column: non-null, blank and non-blank space-padded counts, max length, min and max."""
    struct_exprs = []
    for name in _columns_of_type(df, StringType):
        quoted = quote_identifier(name)
        struct_exprs.append(
            f"struct({quote_literal(name)}, count({quoted}), count_if(trim({quoted}) = ''),"
            f" count_if(trim({quoted}) NOT IN ('', {quoted})), max(length({quoted})), min({quoted}), max({quoted}))"
        )
    stats_array = F.expr(
        f"CAST(array({', '.join(struct_exprs)}) AS {_TEXT_STATISTICS_SCHEMA}) AS lines"
    )
    return df.agg(stats_array).select(F.inline("lines"))


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    struct_exprs = []
    for name in df.columns:
        # Hash first so the sketch supports every data type and counts empty strings, which it would otherwise skip.
        hash_expr = f"if({quote_identifier(name)} IS NULL, NULL, xxhash64({quote_identifier(name)}))"
        struct_exprs.append(
            f"struct({quote_literal(name)} AS column_name, count({quote_identifier(name)}) AS non_null_count,"
            f" hll_sketch_estimate(hll_sketch_agg({hash_expr}, {_CARDINALITY_BITS})) AS distinct_estimate)"
        )
    return (
        coalesce_for_sketch(df)
        .selectExpr(f"array({', '.join(struct_exprs)}) AS lines")
        .select(F.inline("lines"))
    )


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `count` of each distinct finite `value` per `measure`. Partial counts are merged in parallel."""
    finite_df = df.select(*[finite_or_null(name).alias(name) for name in columns])
    unpivoted_df = finite_df.unpivot([], quote_identifiers(columns), "measure", "value")
    return unpivoted_df.filter("value IS NOT NULL").groupBy("measure", "value").count()


def quantile_profile(
    df: DataFrame, columns: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute each column's finite value count and one quantile per named probability from value frequencies."""
    quantiles_df = exact_quantiles_by(
        stage(count_values(df, columns)),
        "value",
        list(probabilities.values()),
        ["measure"],
        "count",
    )
    row_exprs = []
    for name in columns:
        quantiles = {
            label: get_segment_quantiles("measure", name)[index]
            for index, label in enumerate(probabilities)
        }
        value_count = sum_if(F.col("measure") == name, F.col("value_count"))
        row_exprs.append(
            {"measure": F.lit(name), "value_count": value_count, **quantiles}
        )
    return aggregate_to_rows(quantiles_df, row_exprs)


def measure_check_impact(df: DataFrame, checks: Sequence[Rule]) -> DataFrame:
    """Return the count and percentage of rows that fail each check."""
    row_exprs = []
    for check in checks:
        affected_count = F.count_if(check.broken)
        affected_pct = percent(affected_count, F.count("*"))
        row_exprs.append(
            {
                "check_name": F.lit(check.name),
                "affected_rows": affected_count,
                "affected_pct": affected_pct,
            }
        )
    return aggregate_to_rows(df, row_exprs)


@dataclass(frozen=True)
class Profile:
    """Profiling results for a table."""

    summary: DataFrame
    column_types: DataFrame
    null_counts: DataFrame
    statistics: DataFrame
    preview: DataFrame


def profile(
    df: DataFrame, measures: Sequence[Column] = (), preview_rows: int = 20
) -> Profile:
    """Profile a table. The summary (shape plus any extra `measures`) and null counts are computed in one pass."""
    metrics_df = stage(df.agg(*shape_measures(df), *measures, _null_counts(df)))
    return Profile(
        summary=metrics_df.drop("nulls"),
        column_types=column_types(df),
        null_counts=metrics_df.select("nulls.*"),
        statistics=column_statistics(df),
        preview=df.limit(preview_rows),
    )
