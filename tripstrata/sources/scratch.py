"""Staging of intermediate results in the shared checkpoint directory, where they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tripstrata.session import runs_locally
from tripstrata.sources import files


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not runs_locally(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripstrata-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_get_scratch_root(spark)}/tripstrata/{prefix}-{uuid4().hex}"


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared checkpoint directory and read it back.

    This avoids recomputation and keeps approximate results consistent across later actions. The
    files are not deleted, because the returned DataFrame reads them lazily.
    """
    return _write_and_read_back(df, scratch_path(df.sparkSession, "stage"))


def _remove_scratch_folder(spark: SparkSession, scratch_dir: str) -> None:
    fs, hadoop_path = files.get_filesystem_and_path(spark, scratch_dir)
    fs.delete(hadoop_path, True)


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `df` like `stage`, but delete the files on exit. The result is valid only in this context."""
    scratch_dir = scratch_path(df.sparkSession, "stage")
    staged_df = _write_and_read_back(df, scratch_dir)
    try:
        yield staged_df
    finally:
        _remove_scratch_folder(df.sparkSession, scratch_dir)


@contextmanager
def folder_until_done(spark: SparkSession, parent_dir: str) -> Iterator[str]:
    """Create a temporary directory that is deleted on success and kept for a retry on failure."""
    scratch_dir = f"{parent_dir}/{uuid4().hex}"
    files.make_folder(spark, scratch_dir)
    yield scratch_dir
    _remove_scratch_folder(spark, scratch_dir)
