"""A lakehouse root directory containing a landing zone, three medallion layers and job state."""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from tripstrata.session import bound_task_memory
from tripstrata.sources import catalog, files
from tripstrata.sources.layout import UNPARTITIONED, Layout
from tripstrata.sources.scratch import scratch_path
from tripstrata.sources.snapshots import SnapshotTable
from tripstrata.sources.tables import BatchTable, SinkTable, Table

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Lakehouse:
    """Storage for tables and job state. Layer `silver` of the lakehouse `cabs` maps to the schema `cabs_silver`."""

    spark: SparkSession
    root: str
    name: str
    file_format: str = "parquet"

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, name: str, file_format: str = "parquet"
    ) -> Lakehouse:
        """Open a lakehouse on shared storage, creating its schemas and landing zone if missing."""
        bound_task_memory(spark)
        lake = cls(spark, files.qualify_path(spark, root), name, file_format)
        for layer in LAYERS:
            catalog.create_schema(spark, lake.schema(layer), f"{lake.root}/{layer}")
        files.make_folder(spark, f"{lake.root}/landing")
        return lake

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse in the cluster's shared checkpoint directory for a one-off run."""
        return cls.open(spark, scratch_path(spark, "lake"), f"run_{uuid4().hex[:12]}")

    def schema(self, layer: str) -> str:
        """Return the catalog schema name for a layer."""
        return f"{self.name}_{layer}"

    def landing(self, source: str) -> str:
        """Return the landing directory for a source."""
        return f"{self.root}/landing/{source}"

    def progress(self, job: str) -> str:
        """Return the directory for a job's checkpoint or task results."""
        return f"{self.root}/progress/{job}"

    def table(self, layer: str, name: str, layout: Layout = UNPARTITIONED) -> Table:
        """Return a table for batch writes."""
        return Table(*self._address(layer, name), layout, self.file_format)

    def batch_table(
        self, layer: str, name: str, layout: Layout = UNPARTITIONED
    ) -> BatchTable:
        """Return a table for micro-batch appends."""
        return BatchTable(*self._address(layer, name), layout, self.file_format)

    def sink_table(self, layer: str, name: str) -> SinkTable:
        """Return a table that a streaming query appends to directly."""
        return SinkTable(*self._address(layer, name), file_format=self.file_format)

    def snapshot_table(
        self, layer: str, name: str, layout: Layout = UNPARTITIONED
    ) -> SnapshotTable:
        """Return a versioned table for merges."""
        return SnapshotTable(*self._address(layer, name), layout)

    def register_tables(self) -> list[str]:
        """Register all saved tables in the catalog and return their names. Snapshots use their current version."""
        candidates = [
            table_factory(layer, name)
            for layer in LAYERS
            for name in files.list_entries(self.spark, f"{self.root}/{layer}")
            for table_factory in (self.table, self.snapshot_table)
        ]
        existing_tables = [table for table in candidates if table.exists()]
        for table in existing_tables:
            table.register()
        return [table.name for table in existing_tables]

    def _address(self, layer: str, name: str) -> tuple[SparkSession, str, str]:
        return self.spark, f"{self.schema(layer)}.{name}", f"{self.root}/{layer}/{name}"
