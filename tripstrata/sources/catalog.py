"""Helpers for creating and listing schemas and tables in the session catalog."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tripstrata.functions.quoting import (
    quote_identifiers,
    quote_literal,
    quote_identifier,
)
from tripstrata.sources import files
from tripstrata.sources.layout import NULL_PARTITION


def create_schema(spark: SparkSession, schema: str, location: str) -> None:
    """Create a schema if it is missing. Raise if it exists at another location, since it holds different tables."""
    if not spark.catalog.databaseExists(schema):
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(schema)} LOCATION {quote_literal(location)}"
        )
        return
    existing_location = unquote(spark.catalog.getDatabase(schema).locationUri)
    if files.qualify_path(spark, existing_location) != files.qualify_path(
        spark, location
    ):
        raise ValueError(
            f"schema {schema} already lies at {existing_location}, not at {location}"
        )


def register_parquet(spark: SparkSession, schema: str, table: str, path: str) -> None:
    """Register existing Parquet data as an external table without copying it."""
    location = quote_literal(files.qualify_path(spark, path))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_identifier(schema)}.{quote_identifier(table)} USING parquet LOCATION {location}"
    )


def register_table(
    spark: SparkSession,
    name: str,
    columns: StructType,
    partition_by: Sequence[str],
    path: str,
    file_format: str = "parquet",
) -> None:
    """Register an external table with an explicit schema. Partitions must be added separately."""
    partition_ddl = (
        f"PARTITIONED BY ({', '.join(quote_identifiers(partition_by))})"
        if partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns.toDDL()}) USING {file_format} {partition_ddl} LOCATION {quote_literal(path)}"
    )


def unregister_table(spark: SparkSession, name: str) -> None:
    """Drop an external table from the catalog. Raise for a managed table, because Spark would delete its files."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is not an external table")
        spark.sql(f"DROP TABLE {name}")


def partition_clause(partition: str) -> str:
    """Convert a partition path to a SQL PARTITION clause."""
    levels = (level.split("=", 1) for level in partition.split("/"))
    specs = (
        f"{quote_identifier(name)} = {'NULL' if value == NULL_PARTITION else quote_literal(value)}"
        for name, value in levels
    )
    return f"PARTITION ({', '.join(specs)})"


def add_partitions(
    spark: SparkSession, name: str, locations: Mapping[str, str]
) -> None:
    """Register partitions at the given locations and refresh the table's cached file listing."""
    if locations:
        clauses = (
            f"{partition_clause(partition)} LOCATION {quote_literal(locations[partition])}"
            for partition in locations
        )
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(clauses)}")
    spark.catalog.refreshTable(name)


def list_schemas(spark: SparkSession, pattern: str = "*") -> list[str]:
    """Return the names of the schemas that match a pattern."""
    return sorted(
        row.namespace
        for row in spark.sql(f"SHOW SCHEMAS LIKE {quote_literal(pattern)}").collect()
    )


def list_tables(spark: SparkSession, schema: str) -> list[str]:
    """Return the unqualified table names in a schema, excluding temporary views."""
    table_rows = spark.sql(f"SHOW TABLES IN {quote_identifier(schema)}").collect()
    return sorted(row.tableName for row in table_rows if not row.isTemporary)
