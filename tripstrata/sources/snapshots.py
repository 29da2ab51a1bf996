"""Versioned copy-on-write Parquet tables, for merges that must not overwrite their input files.

Each write stores the changed partitions in a new directory, then commits the next version with a
manifest that maps each partition to its directory. A failed write therefore leaves the table
unchanged, earlier versions stay readable, and unchanged partitions are never copied. No files are
deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tripstrata.functions.quoting import quote_identifiers
from tripstrata.operators.frames import conform_to_schema, create_empty_df
from tripstrata.sources import catalog, files
from tripstrata.sources.layout import UNPARTITIONED, Layout


class Load(NamedTuple):
    """An idempotency key for a load, such as micro-batch 7 of a stream. Numbers must increase for each source."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class SnapshotTable:
    """A table with numbered versions, starting at 1."""

    spark: SparkSession
    name: str
    path: str
    layout: Layout = UNPARTITIONED

    @property
    def _versions(self) -> files.Journal:
        return files.Journal(self.spark, f"{self.path}/versions")

    def version(self) -> int:
        """Return the current version, or 0 if the table has not been written."""
        return self._versions.last_number()

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version() > 0

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at the given version, defaulting to the current one."""
        manifest = self._note(version)
        return self._scan(manifest, manifest["writes"])

    def partitions(self) -> set[str]:
        """Return the partition names in the current version."""
        return set(self._note()["writes"])

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions of the current version without listing or opening any others."""
        manifest = self._note()
        return self._scan(manifest, manifest["writes"].keys() & set(partitions))

    def changed_since(self, version: int) -> set[str]:
        """Return the partitions written or removed since the given version."""
        previous_writes = self._note(version)["writes"] if version else {}
        return {
            partition
            for partition, _ in previous_writes.items() ^ self._note()["writes"].items()
        }

    def applied(self) -> dict[str, int]:
        """Return the last applied load number for each source."""
        return (self._versions.last() or {}).get("applied", {})

    def has_applied(self, load: Load) -> bool:
        """Return whether a load has already been applied. Its number is committed atomically with its data."""
        return self.applied().get(load.source, -1) >= load.number

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._versions.append(
                {
                    "schema": schema.toNullable().jsonValue(),
                    "writes": {},
                    "applied": {},
                },
                after=0,
            )

    def overwrite(self, df: DataFrame) -> int:
        """Replace the table's data and schema with those of `df` and return the new version number."""
        current_version = self.version()
        manifest = {
            "schema": df.schema.toNullable().jsonValue(),
            "writes": self._write(df),
            "applied": {},
        }
        return self._versions.append(manifest, after=current_version)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str], load: Load | None = None
    ) -> int:
        """Replace the contents of the given partitions with `df` and return the new version number."""
        current_version = self.version()
        manifest = self._note(current_version)
        new_writes = (
            self._write(conform_to_schema(df, StructType.fromJson(manifest["schema"])))
            if partitions
            else {}
        )
        if unexpected_partitions := new_writes.keys() - set(partitions):
            raise ValueError(
                f"rows fall outside the partitions to replace: {sorted(unexpected_partitions)}"
            )
        manifest["writes"] = {
            name: write_id
            for name, write_id in manifest["writes"].items()
            if name not in partitions
        } | new_writes
        if load:
            manifest["applied"][load.source] = load.number
        return self._versions.append(manifest, after=current_version)

    def restore(self, version: int) -> int:
        """Restore an earlier version with a metadata-only commit and return the new version number."""
        return self._versions.append(self._note(version))

    def register(self) -> None:
        """Register the current version in the session catalog so it can be queried with SQL."""
        manifest = self._note()
        locations = self._folders(manifest, manifest["writes"])
        partition_by = [
            level.partition("=")[0]
            for level in min(locations, default="").split("/")
            if level
        ]
        table_dir = locations.pop("", f"{self.path}/empty")
        files.make_folder(self.spark, table_dir)
        catalog.unregister_table(self.spark, self.name)
        schema = StructType.fromJson(manifest["schema"])
        range_fields = [
            StructField(name, LongType())
            for name in partition_by
            if name not in schema.names
        ]
        catalog.register_table(
            self.spark,
            self.name,
            StructType([*schema, *range_fields]),
            partition_by,
            table_dir,
        )
        catalog.add_partitions(self.spark, self.name, locations)

    def _folders(
        self, manifest: dict[str, Any], partitions: Collection[str]
    ) -> dict[str, str]:
        return {
            name: f"{self.path}/data/write_id={manifest['writes'][name]}/{name}"
            for name in sorted(partitions)
        }

    def _note(self, version: int | None = None) -> dict[str, Any]:
        return self._versions.read(self.version() if version is None else version)

    def _write(self, df: DataFrame) -> dict[str, str]:
        write_id = uuid4().hex
        write_dir = f"{self.path}/data/write_id={write_id}"
        self.layout.writer(df).parquet(write_dir)
        depth = len(self.layout.levels)
        return dict.fromkeys(
            (
                files.list_partition_folders(self.spark, write_dir, depth)
                if depth
                else [""]
            ),
            write_id,
        )

    def _scan(self, manifest: dict[str, Any], partitions: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        if not partitions:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(
            StructType([*schema, StructField("write_id", StringType())])
        )
        df = reader.option("basePath", f"{self.path}/data").parquet(
            *self._folders(manifest, partitions).values()
        )
        return df.selectExpr(*quote_identifiers(schema.names))
