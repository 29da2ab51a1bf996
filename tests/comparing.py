"""Assertion helpers that compare a DataFrame with a DuckDB reference query or another DataFrame."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tripstrata.sources import schemas

_ROUNDED_MEAN = "round(avg(fare_amount), 2)"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with each dataset in `data_dir` loaded as a table of the same name."""
    connection = duckdb.connect()
    for name in schemas.SCHEMAS_BY_NAME:
        connection.from_arrow(pq.read_table(f"{data_dir}/{name}.parquet")).create(name)
    return connection


def to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    normalized_fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(normalized_fields))


def _order(row: tuple) -> list[str]:
    """Return a sort key with non-float columns first, so floating-point error cannot change which rows are paired."""
    exact_keys = [repr(value) if not isinstance(value, float) else "" for value in row]
    return exact_keys + [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    return sorted(
        zip(*(column.to_pylist() for column in to_arrow_table(result).columns)),
        key=_order,
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def _rows_match(actual: tuple, expected: tuple) -> bool:
    return all(
        _values_match(left, right) for left, right in zip(actual, expected, strict=True)
    )


def _except_all(left: pa.Table, right: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("these", left)
        connection.register("others", right)
        return connection.sql("FROM these EXCEPT ALL FROM others").to_arrow_table()


def assert_same_rows(
    actual_data: DataFrame | pa.Table, expected_data: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, including duplicates, in any order and within floating-point tolerance."""
    actual = to_arrow_table(actual_data)
    expected = to_arrow_table(expected_data)
    assert (
        actual.schema == expected.schema
    ), f"found {actual.schema}, wanted {expected.schema}"
    extra = to_sorted_rows(_except_all(actual, expected))
    missing = to_sorted_rows(_except_all(expected, actual))
    assert len(extra) == len(
        missing
    ), f"{len(actual)} rows for {len(expected)}: extra {extra[:3]}, missing {missing[:3]}"
    for left, right in zip(extra, missing):
        assert _rows_match(left, right), f"found {left}, wanted {right}"


def assert_matches_sql(
    result_df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the DataFrame has the same schema and rows as the SQL query result.

    An average fare of exactly half a cent can round either way depending on summation order. The query is
    therefore also run with that average shifted down and up by an epsilon, and each row may match either result.
    """
    actual = to_arrow_table(result_df)
    expected = to_arrow_table(connection.sql(sql).to_arrow_table())
    if (
        "avg_fare" in actual.column_names
        and actual.schema == expected.schema
        and len(actual) == len(expected) > 0
    ):
        perturbed_queries = [
            sql.replace(_ROUNDED_MEAN, f"round(avg(fare_amount) {sign} 1e-9, 2)")
            for sign in "-+"
        ]
        lower_rows, upper_rows = (
            to_sorted_rows(connection.sql(query).to_arrow_table())
            for query in perturbed_queries
        )
        expected_rows = [
            low if _rows_match(row, low) else high
            for row, low, high in zip(to_sorted_rows(actual), lower_rows, upper_rows)
        ]
        expected = pa.table(
            [list(column) for column in zip(*expected_rows)], schema=expected.schema
        )
    assert_same_rows(actual, expected)
