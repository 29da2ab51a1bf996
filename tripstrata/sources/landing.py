"""Landing zone I/O: Parquet deliveries, CSV lookups and row-level lineage."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripstrata.sources import files
from tripstrata.sources.layout import SMALL_ROW_GROUPS

LINEAGE_COLUMNS = ("_source_file", "_ingested_at", "_source")
# Placeholder delivery name for a source with no rows.
EMPTY_DELIVERY = "empty"

# Escape quotes by doubling them (RFC 4180), so backslashes are treated as literal characters.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def delivery_folder(landing_dir: str, delivery: object) -> str:
    """Return the directory for a delivery's files."""
    return f"{landing_dir}/delivery={delivery}"


def land_delivery(df: DataFrame, landing_dir: str, delivery: object) -> None:
    """Write one delivery to the landing directory, overwriting only that delivery."""
    df.write.mode("overwrite").options(**SMALL_ROW_GROUPS).parquet(
        delivery_folder(landing_dir, delivery)
    )


def land_deliveries(df: DataFrame, landing_dir: str, delivery_col: Column) -> list[str]:
    """Overwrite a landing directory, partitioned by `delivery_col`, and return the sorted delivery names.

    The write is a single pass with no shuffle, so a large delivery produces many files. An empty source
    is written as one empty delivery to preserve its schema.
    """
    writer = df.withColumn("delivery", delivery_col).write.partitionBy("delivery")
    writer.mode("overwrite").options(
        partitionOverwriteMode="static", **SMALL_ROW_GROUPS
    ).parquet(landing_dir)
    names = [
        path.partition("=")[2]
        for path in files.list_partition_folders(df.sparkSession, landing_dir, 1)
    ]
    if not names:
        names = [EMPTY_DELIVERY]
        land_delivery(df.limit(0), landing_dir, EMPTY_DELIVERY)
    return names


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all Parquet files under a directory or glob, without partition discovery."""
    return spark.read.option("recursiveFileLookup", True).parquet(path)


def add_lineage(
    df: DataFrame, source: str, ingested_at: datetime | None = None
) -> DataFrame:
    """Add source file, ingestion time and source label columns to a batch or streaming file scan."""
    ingestion_time = (
        F.current_timestamp() if ingested_at is None else F.lit(ingested_at)
    )
    return df.withColumns(
        dict(
            zip(
                LINEAGE_COLUMNS,
                [F.col("_metadata.file_path"), ingestion_time, F.lit(source)],
            )
        )
    )


def land_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header, overwriting `path`. Nulls become empty fields and empty strings are quoted."""
    df.write.mode("overwrite").options(**_CSV_DIALECT).csv(path)


def read_csv(
    spark: SparkSession, path: str, string_columns: Collection[str] = ()
) -> DataFrame:
    """Read CSV with a header and an inferred schema. Unquoted empty fields are read as null.

    `string_columns` are read as strings even if every value looks numeric, so '007' keeps its leading zeros.
    """
    # By default, quoted empty strings are also read as null. A sentinel absent from the data keeps them distinct.
    reader = spark.read.options(**_CSV_DIALECT, multiLine=True, nullValue="\uffff")
    string_column_names = {name.lower() for name in string_columns}
    fields = [
        (
            StructField(field.name, StringType())
            if field.name.lower() in string_column_names
            else field
        )
        for field in reader.csv(path, inferSchema=True).schema
    ]
    return reader.schema(StructType(fields)).csv(path)
