"""Catalog tables that also store their table definition alongside the data.

The definition is written last, so a table exists only once its first write is complete, and a
session without a persistent metastore can register it again.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import NumericType, StructField, StructType

from tripstrata.functions.quoting import quote_identifiers
from tripstrata.operators.frames import conform_to_schema, create_empty_df
from tripstrata.sources import catalog, files
from tripstrata.sources.layout import (
    NULL_PARTITION,
    SMALL_ROW_GROUPS,
    UNPARTITIONED,
    Layout,
)

# Min/max statistics on the file path cost about 10% of a write, and scans can use dictionary filtering instead.
_WRITE_OPTIONS = {
    "parquet.column.statistics.enabled#_source_file": "false",
    "parquet.compression": "zstd",
}
_SMALL_FILE_BYTES = 128 << 10


class SchemaMismatch(ValueError):
    """Raised when appended data does not match the table schema. `misfits` maps each column to its error."""

    def __init__(self, table: str, mismatches: Mapping[str, str]):
        self.misfits = dict(mismatches)
        details = ", ".join(
            f"{column} ({reason})" for column, reason in self.misfits.items()
        )
        super().__init__(f"cannot append to {table}: {details}")


@dataclass(frozen=True)
class _CatalogTable:
    spark: SparkSession
    name: str
    path: str
    layout: Layout = UNPARTITIONED
    file_format: str = "parquet"

    @property
    def _definitions(self) -> files.Journal:
        return files.Journal(self.spark, f"{self.path}/.definition")

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return self._definitions.last_number() > 0

    def register(self) -> None:
        """Register the table in the session catalog if needed."""
        self._definition()

    def read(self) -> DataFrame:
        """Read the table, preserving the column order it was written with."""
        columns = self._schema().names
        return self.spark.table(self.name).selectExpr(*quote_identifiers(columns))

    def _replacing(self, df: DataFrame, partition_mode: str) -> DataFrameWriter:
        """Return a writer that overwrites all partitions ('static') or only those present in `df` ('dynamic')."""
        writer = (
            self.layout.within(df.columns)
            .writer(df)
            .format(self.file_format)
            .mode("overwrite")
        )
        return writer.options(
            partitionOverwriteMode=partition_mode, **_WRITE_OPTIONS, **SMALL_ROW_GROUPS
        )

    def _define(
        self,
        schema: StructType,
        partition_by: Collection[str],
        notes: Mapping[str, Any],
    ) -> None:
        fields = StructType(
            [StructField(field.name, field.dataType) for field in schema]
        ).toNullable()
        self._definitions.append(
            {
                "schema": fields.jsonValue(),
                "partition_by": list(partition_by),
                "notes": notes,
            }
        )

    def _definition(self) -> dict[str, Any]:
        """Load the stored definition, registering the table in the session catalog if needed."""
        definition = self._definitions.last()
        if definition is None:
            raise FileNotFoundError(f"{self.name} has not been written to {self.path}")
        if not self.spark.catalog.tableExists(self.name):
            schema = StructType.fromJson(definition["schema"])
            partition_by = definition["partition_by"]
            catalog.register_table(
                self.spark, self.name, schema, partition_by, self.path, self.file_format
            )
            if partition_by:
                self.spark.catalog.recoverPartitions(self.name)
        return definition

    def _schema(self) -> StructType:
        return StructType.fromJson(self._definition()["schema"])

    def _register_partitions(self, partitions: Collection[str]) -> None:
        catalog.add_partitions(
            self.spark, self.name, {name: f"{self.path}/{name}" for name in partitions}
        )


class Table(_CatalogTable):
    """A table for batch jobs that supports full overwrites, appends and partition overwrites.

    As with any plain Parquet table, writes are not atomic and must be rerun after a failure. Use a
    `SnapshotTable` for data that cannot be rebuilt from an upstream layer.
    """

    def overwrite(self, df: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        """Overwrite the data, the schema and all partitions. `notes` is stored as table metadata."""
        self._replacing(df, "static").saveAsTable(self.name, path=self.path)
        self._define(
            df.schema, self.layout.within(df.columns).columns, dict(notes or {})
        )

    def notes(self) -> dict[str, Any]:
        """Return the metadata stored by the last overwrite."""
        return self._definition()["notes"]

    def append(self, df: DataFrame, evolve: bool = False) -> None:
        """Append rows, matching columns by name and filling missing columns with null.

        Raises `SchemaMismatch` before writing if a column has a different type, or if it is new and
        schema evolution (`evolve`) is disabled. Adding columns does not rewrite existing files.
        """
        table_types = {
            field.name.lower(): field.dataType.simpleString()
            for field in self._schema()
        }
        mismatches, new_fields = {}, []
        for field in df.schema:
            actual = field.dataType.simpleString()
            expected = table_types.get(field.name.lower())
            if expected is None and evolve:
                new_fields.append(field)
            elif expected != actual:
                mismatches[field.name] = (
                    "not in the table"
                    if expected is None
                    else f"{actual}, saved as {expected}"
                )
        if mismatches:
            raise SchemaMismatch(self.name, mismatches)
        self.add_columns(new_fields)
        schema = self.spark.table(self.name).schema
        self.layout.within(schema.names).arrange(
            conform_to_schema(df, schema)
        ).write.insertInto(self.name)
        # A micro-batch is written by its own session, so refresh the table in this one.
        self.spark.catalog.refreshTable(self.name)

    def add_columns(self, fields: Collection[StructField]) -> None:
        """Add any of `fields` that are missing from the table. Existing rows are null in the new columns."""
        definition = self._definition()
        schema = StructType.fromJson(definition["schema"])
        existing = {name.lower() for name in schema.names}
        if added := [
            StructField(field.name, field.dataType)
            for field in fields
            if field.name.lower() not in existing
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(added).toNullable().toDDL()})"
            )
            self._define(
                StructType([*schema, *added]),
                definition["partition_by"],
                definition["notes"],
            )

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions without listing or scanning any others."""
        return self.read().filter(self.layout.among(partitions))

    def read_by_file_size(
        self, partitions: Collection[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Read the given partitions, split into rows from regular-sized files and rows from small files."""
        df = self.read_partitions(partitions)
        is_small = F.col("_metadata.file_size") < _SMALL_FILE_BYTES
        return df.filter(~is_small), df.filter(is_small)

    def prearranged(self) -> Table:
        """Return this table with rebalancing disabled, for writing data already clustered by partition."""
        return replace(self, layout=replace(self.layout, rebalance=False))

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str],
        populated: set[str] | None = None,
    ) -> None:
        """Overwrite the given partitions with `df`, which may itself be read from this table.

        If the partitions present in `df` are already known, pass them as `populated` to avoid an extra scan.
        """
        schema = self._schema()
        if not self.layout.within(schema.names).columns:
            raise ValueError(f"{self.name} is not partitioned")
        df = conform_to_schema(df, schema)
        populated = self.layout.partitions_of(df) if populated is None else populated
        if unexpected := populated - set(partitions):
            raise ValueError(
                f"rows fall outside the partitions to replace: {sorted(unexpected)}"
            )
        to_truncate = set(partitions) - populated
        numeric = [
            field.name for field in schema if isinstance(field.dataType, NumericType)
        ]
        if any(
            f"{name}={NULL_PARTITION}" in partition.split("/")
            for name in numeric
            for partition in to_truncate
        ):
            raise ValueError(
                "Spark cannot empty the null partition of a numeric column; use a SnapshotTable"
            )
        self._replacing(df, "dynamic").save(self.path)
        # Dynamic overwrite skips partitions that receive no rows, so truncate those explicitly.
        empty_df = create_empty_df(self.spark, df.drop(*self.layout.columns).schema)
        for clause in map(catalog.partition_clause, to_truncate):
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} {clause} TABLE {{rows}}", rows=empty_df
            )
        self._register_partitions(populated)


class BatchTable(_CatalogTable):
    """An append-only table for `foreachBatch`, with one directory per micro-batch.

    Writes are idempotent: a replayed micro-batch overwrites its own directory.
    """

    def append_batch(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch and return it read back from storage, for use by the next layer."""
        batch_dir = f"batch_id={batch_id}"
        self._replacing(df, "static").save(f"{self.path}/{batch_dir}")
        if not self.exists():
            schema = df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).schema
            self._define(schema, ["batch_id", *self.layout.columns], {})
        self.register()
        if self.layout.columns:
            partitions = files.list_partition_folders(
                self.spark, f"{self.path}/{batch_dir}", len(self.layout.columns)
            )
            self._register_partitions(
                [f"{batch_dir}/{partition}" for partition in partitions]
            )
        else:
            self._register_partitions([batch_dir])
        return self._batches(f"batch_id = {batch_id}")

    def read(self) -> DataFrame:
        """Read the rows of all micro-batches."""
        return self._batches("true")

    def saved_before(self, batch_id: int, like: DataFrame) -> DataFrame | None:
        """Return rows from earlier micro-batches whose column values occur in `like`, or None if there are none.

        `like` should contain only low-cardinality columns, such as dates, which prune partitions and row groups.
        """
        if not self.exists():
            return None
        previous_df = self._batches(f"batch_id < {batch_id}")
        distinct_rows = like.distinct().collect()
        for index, name in enumerate(quote_identifiers(like.columns)):
            values = {row[index] for row in distinct_rows}
            predicate = F.col(name).isin(sorted(values - {None}))
            previous_df = previous_df.filter(
                predicate | F.isnull(name) if None in values else predicate
            )
        return None if previous_df.isEmpty() else previous_df

    def _batches(self, condition: str) -> DataFrame:
        return super().read().filter(condition).drop("batch_id")


class SinkTable(_CatalogTable):
    """An unpartitioned table written by Spark's file sink, whose metadata log guarantees exactly-once appends."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer that appends the stream to the table."""
        if not self.exists():
            self._define(stream.schema, (), {})
        self.register()
        return (
            stream.writeStream.format(self.file_format)
            .outputMode("append")
            .option("path", self.path)
        )

    def read(self) -> DataFrame:
        """Read the rows that the stream has committed so far."""
        self.register()
        self.spark.catalog.refreshTable(self.name)
        return super().read()
