"""Readers for a data directory with one Parquet file or directory per dataset, named `<dataset>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstrata.session import bound_task_memory, scale_shuffle_partitions
from tripstrata.sources import files, schemas

# A low estimate of the Parquet row size, used to approximate row counts without running a job.
_STORED_ROW_BYTES = 16


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema, sizing splits and shuffle partitions to fit in task memory."""
    bound_task_memory(spark)
    path = dataset_path(data_dir, name)
    scale_shuffle_partitions(spark, files.size(spark, path) // _STORED_ROW_BYTES)
    return spark.read.schema(schemas.SCHEMAS_BY_NAME[name]).parquet(path)


def read_with_file_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with the schema stored in its files, so that profiling reflects the actual data."""
    return spark.read.parquet(dataset_path(data_dir, name))
