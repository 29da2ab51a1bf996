"""Output table validation: row counts, checksums and key uniqueness."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.quoting import quote_identifiers, quote_literal
from tripstrata.operators.frames import aggregate_to_rows, union_by_name

logger = logging.getLogger(__name__)


class ValidationError(ValueError):
    """Raised when output data fails a validation check."""


def _union_with_table_index(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        df.selectExpr(f"{index} AS place") for index, df in enumerate(tables.values())
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single row of row counts, one column per table name, using one job that decodes no columns."""
    count_exprs = [
        f"count_if(place = {index}) AS {name}"
        for index, name in enumerate(quote_identifiers(tables))
    ]
    return _union_with_table_index(tables).selectExpr(*count_exprs)


def compare_row_counts(
    tables: Mapping[str, DataFrame], expected_counts: Mapping[str, int]
) -> DataFrame:
    """Return one row per expected table: `table_name`, `expected`, `actual` (null for a missing table) and `ok`."""
    table_indexes = {name: index for index, name in enumerate(tables)}
    row_exprs = []
    for name, count in expected_counts.items():
        expected = F.lit(count).cast("bigint")
        actual = F.expr(
            f"count_if(place = {table_indexes[name]})"
            if name in table_indexes
            else "CAST(NULL AS BIGINT)"
        )
        row_exprs.append(
            {
                "table_name": F.lit(name),
                "expected": expected,
                "actual": actual,
                "ok": actual.eqNullSafe(expected),
            }
        )
    return aggregate_to_rows(_union_with_table_index(tables), row_exprs)


def require_row_counts(comparison_df: DataFrame) -> None:
    """Log each comparison row (name, `expected`, `actual`, `ok`), then raise `ValidationError` listing any failures."""
    failures = []
    for name, expected, actual, ok in comparison_df.collect():
        message = f"{name}: expected {expected}, found {actual}"
        if not ok and expected == actual:
            message += " with other content"
        logger.log(logging.INFO if ok else logging.ERROR, message)
        if not ok:
            failures.append(message)
    if failures:
        raise ValidationError(f"{len(failures)} check(s) failed: {'; '.join(failures)}")


def row_hashes(columns: Collection[str]) -> list[str]:
    """Return SQL expressions for two differently seeded 64-bit hashes of the given columns."""
    # xxhash64 skips nulls, so without the null flags (1, null) would collide with (null, 1).
    hash_args = ", ".join(
        f"{column} IS NULL, {column}" for column in quote_identifiers(sorted(columns))
    )
    return [f"xxhash64({seed}, {hash_args})" for seed in (1, 2)]


def checksums(
    tables: Mapping[str, DataFrame], exclude_columns: Collection[str] = ()
) -> DataFrame:
    """Return one row per table: `table_name`, `row_count` and a `checksum` of all columns except `exclude_columns`.

    The checksum sums two different 64-bit hashes over all rows. It is independent of row, column and
    file order, is sensitive to duplicate rows, and does not shuffle the input rows.
    """

    def compute_checksum(name: str, df: DataFrame) -> DataFrame:
        hash_exprs = row_hashes(set(df.columns) - set(exclude_columns))
        sums_sql = ", ".join(
            f"CAST(sum(CAST({hash_expr} AS DECIMAL(38, 0))) AS STRING)"
            for hash_expr in hash_exprs
        )
        return df.selectExpr(
            f"{quote_literal(name)} AS table_name",
            "count(*) AS row_count",
            f"concat_ws('/', {sums_sql}) AS checksum",
        )

    return union_by_name(compute_checksum(name, df) for name, df in tables.items())


def require_unique(df: DataFrame, *key_columns: str) -> None:
    """Raise `ValidationError` if there are duplicate keys, reporting their count and the first in sort order."""
    duplicates_df = (
        df.groupBy(*quote_identifiers(key_columns))
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
    )
    duplicate_count, first_key = duplicates_df.agg(
        F.count("*"), F.min(F.struct(*quote_identifiers(key_columns)))
    ).first()
    if duplicate_count:
        raise ValidationError(
            f"{duplicate_count} key(s) occur more than once, the first being {first_key.asDict()}"
        )
