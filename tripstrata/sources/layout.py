"""Table partitioning and file layout.

A partition is named by its relative path, for example `report_date=2024-04-01/report_hour=7`. An
unpartitioned table has a single partition named ''.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tripstrata.functions.quoting import quote_literal, quote_identifier

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Tasks read whole Parquet row groups (up to 128 MB by default) regardless of the split size.
SMALL_ROW_GROUPS = {"parquet.block.size": str(8 << 20)}


@dataclass(frozen=True)
class KeyRanges:
    """Range subpartitioning on an integer key. Range numbers wrap around to cap the partition count."""

    key: str
    width: int = 1 << 20
    folders: int = 1024

    @property
    def name(self) -> str:
        """The name of the derived partition column."""
        return f"{self.key}_range"

    @property
    def number(self) -> str:
        """The SQL expression for a row's range number."""
        return f"pmod({quote_identifier(self.key)} div {self.width}, {self.folders})"


def _partition_folder_expr(name: str, value_expr: str) -> str:
    return f"{quote_literal(name + '=')} || coalesce(CAST({value_expr} AS STRING), '{NULL_PARTITION}')"


@dataclass(frozen=True)
class Layout:
    """A table's partitioning scheme. Partition columns must be dates or integers.

    Set `rebalance` when there are many partitions: each task would otherwise write a small file to
    every one. Rebalancing coalesces small partitions and splits skewed ones across tasks. `sort_by`
    lets key lookups skip most of a file. Only versioned tables support `ranges`.
    """

    columns: tuple[str, ...] = ()
    rebalance: bool = False
    sort_by: tuple[str, ...] = ()
    ranges: KeyRanges | None = None

    @property
    def levels(self) -> dict[str, str]:
        """A mapping from each partition level's name to the SQL expression for its value."""
        column_exprs = {name: quote_identifier(name) for name in self.columns}
        return (
            column_exprs | {self.ranges.name: self.ranges.number}
            if self.ranges
            else column_exprs
        )

    @property
    def inputs(self) -> tuple[str, ...]:
        """The source columns that determine a row's partition."""
        return (*self.columns, self.ranges.key) if self.ranges else self.columns

    def within(self, available_columns: Collection[str]) -> Layout:
        """Return a copy of this layout with only the partition columns in `available_columns`."""
        return replace(
            self,
            columns=tuple(name for name in self.columns if name in available_columns),
        )

    def partition(self) -> Column:
        """Return a column expression for each row's partition name."""
        return F.expr(
            " || '/' || ".join(
                _partition_folder_expr(*level) for level in self.levels.items()
            )
            or "''"
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition names of the rows in `df`."""
        values_df = df.selectExpr(
            *[
                f"{expr} AS {quote_identifier(name)}"
                for name, expr in self.levels.items()
            ]
        )
        return {
            row[0]
            for row in values_df.distinct()
            .select(Layout(tuple(self.levels)).partition())
            .collect()
        }

    def could_hold(self, keys_df: DataFrame, partitions: Collection[str]) -> set[str]:
        """Prune `partitions` to those that may contain a key in `keys_df`."""
        if not self.ranges or self.ranges.key not in keys_df.columns:
            return set(partitions)
        key_ranges = Layout(ranges=self.ranges).partitions_of(keys_df)
        return {name for name in partitions if name.rpartition("/")[2] in key_ranges}

    def among(self, partitions: Collection[str]) -> Column:
        """Return a predicate that prunes a scan to the given partitions."""
        return self.partition().isin(sorted(partitions))

    def arrange(self, df: DataFrame) -> DataFrame:
        """Prepare `df` for writing by adding the range column, rebalancing and sorting as configured."""
        if self.ranges:
            df = df.withColumn(self.ranges.name, F.expr(self.ranges.number))
        if self.rebalance and self.levels:
            df = df.hint("rebalance", *self.levels)
        return (
            df.sortWithinPartitions(*self.levels, *self.sort_by) if self.sort_by else df
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for `df` configured with this layout."""
        writer = self.arrange(df).write
        return writer.partitionBy(*self.levels) if self.levels else writer


UNPARTITIONED = Layout()
